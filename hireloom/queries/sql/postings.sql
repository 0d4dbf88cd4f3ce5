-- uses: staged_records
SELECT * FROM staged_records
WHERE row_no IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY job_id)
