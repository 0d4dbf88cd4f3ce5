-- uses: staged_records
SELECT
  job_id,
  count(*) AS records,
  min(row_no) AS kept_row_no,
  max(row_no) AS last_row_no,
  count(DISTINCT (rating, salary_raw, description_short, description_full)) AS variants
FROM staged_records
WHERE row_no IS NOT NULL
GROUP BY job_id
HAVING count(*) > 1
