-- uses: scrapes
SELECT
  job_link, scrape_id, title, company, location, salary_raw, role_family,
  min(scraped_at) OVER (PARTITION BY job_link) AS first_seen,
  scraped_at AS last_seen
FROM scrapes
WHERE job_link <> ''
QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY scraped_at DESC, scrape_id DESC) = 1
