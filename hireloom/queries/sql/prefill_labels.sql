-- uses: postings
SELECT
  posting_id, sheet.title, sheet.location, description,
  coalesce(role_family, '') AS role_family_label
FROM draft_labels sheet LEFT JOIN postings ON posting_id = job_id
