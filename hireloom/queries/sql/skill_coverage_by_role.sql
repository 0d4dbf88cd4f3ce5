-- uses: posting_skills
SELECT
  role_family,
  CAST(coalesce(found, 0) AS INTEGER) AS skill_count,
  count(*) AS postings,
  count(*) FILTER (description_full = '') AS empty_descriptions,
  count(*) / sum(count(*)) OVER (PARTITION BY role_family) AS share
FROM postings
LEFT JOIN (SELECT job_id, count(*) AS found FROM posting_skills GROUP BY job_id) USING (job_id)
GROUP BY role_family, skill_count
