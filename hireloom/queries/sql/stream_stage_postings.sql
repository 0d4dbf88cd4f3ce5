-- uses: scrapes
SELECT job_id, scrape_id, title, company, location, salary_raw, job_link, posted_date, role_family
FROM scrapes
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY scraped_at, scrape_id) = 1
