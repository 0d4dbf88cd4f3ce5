-- uses: postings
SELECT
  job_id, row_no, p.title, p.company, p.location, r.rating, posted_date_raw AS date_text,
  r.salary, r.description, job_link AS links, r.descriptions
FROM postings p JOIN raw_job_postings r USING (row_no)
