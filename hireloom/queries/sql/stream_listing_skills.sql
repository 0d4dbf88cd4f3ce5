-- uses: scrape_skills
SELECT job_link, skill, category, scrape_id
FROM (
  SELECT job_link, scrape_id FROM scrapes
  WHERE job_link <> '' AND description_full <> ''
  QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY scraped_at DESC, scrape_id DESC) = 1
)
JOIN scrape_skills USING (scrape_id)
