-- uses: staged_records
SELECT row_no, job_id, title, company, location, posted_date_raw AS date_text, job_link AS links
FROM staged_records
WHERE row_no IS NOT NULL
