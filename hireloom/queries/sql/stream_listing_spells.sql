-- uses: scrapes
WITH gaps AS (
  SELECT
    job_link,
    scraped_at,
    epoch_us(scraped_at)
      - lag(epoch_us(scraped_at)) OVER (PARTITION BY job_link ORDER BY scraped_at) AS gap
  FROM scrapes
  WHERE job_link <> ''
)
SELECT job_link, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS scrapes
FROM (
  SELECT
    *,
    count(*) FILTER (gap > 168 * 3600e6) OVER (PARTITION BY job_link ORDER BY scraped_at) AS spell
  FROM gaps
)
GROUP BY job_link, spell
