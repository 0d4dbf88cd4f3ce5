-- uses: scrapes
SELECT
  scrape_date,
  CAST(sum(delivered) AS BIGINT) AS deliveries,
  count(*) AS scrapes,
  count(*) FILTER (is_late) AS late,
  count(*) FILTER (job_link = '') AS no_link,
  count(*) FILTER (description_full = '') AS no_description,
  count(*) FILTER (posted_date IS NULL) AS undated
FROM scrapes
JOIN (SELECT scrape_id, count(*) AS delivered FROM posting_scrapes GROUP BY ALL) USING (scrape_id)
GROUP BY scrape_date
