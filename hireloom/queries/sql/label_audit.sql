-- uses: trimmed_labels, postings
SELECT
  coalesce(posting_id, '') AS posting_id,
  count(*) AS sheet_rows,
  coalesce(string_agg(DISTINCT role_family_label, ', ' ORDER BY role_family_label), '') AS labels,
  CASE
    WHEN count(job_id) = 0 THEN 'unknown_id'
    WHEN count(role_family_label) = 0 THEN 'unlabeled'
    WHEN count(DISTINCT role_family_label) > 1 THEN 'conflict'
    ELSE 'ok'
  END AS status
FROM trimmed_labels LEFT JOIN postings ON posting_id = job_id
GROUP BY 1
