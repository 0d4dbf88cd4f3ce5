-- uses: scrapes
SELECT
  scrape_id, scrape_date, job_id, title, company, location, posted_date, salary_raw, job_link,
  description_full, role_family
FROM scrapes
