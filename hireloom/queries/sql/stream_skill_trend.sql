-- uses: scrape_skills
SELECT
  scrape_date, skill, count(DISTINCT scrape_id) AS scrapes, count(DISTINCT job_link) AS listings
FROM scrapes JOIN scrape_skills USING (scrape_id)
WHERE job_link <> '' AND NOT is_late
GROUP BY ALL
