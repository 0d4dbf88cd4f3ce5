-- uses: postings
SELECT
  job_id, title, company, location, rating, posted_date, posted_date_raw, salary_raw, job_link,
  description_short, description_full, role_family
FROM postings
