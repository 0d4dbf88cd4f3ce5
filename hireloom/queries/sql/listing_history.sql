-- uses: scrapes
WITH compared AS (
  SELECT
    *,
    [title, location, salary_raw, description_full] AS content,
    content IS DISTINCT FROM lag(content)
      OVER (PARTITION BY job_link ORDER BY scraped_at, scrape_id) AS edited
  FROM scrapes
  WHERE job_link <> ''
),
numbered AS (
  SELECT
    *,
    count(*) FILTER (edited) OVER (PARTITION BY job_link ORDER BY scraped_at, scrape_id) AS nth
  FROM compared
)
SELECT
  job_link, CAST(nth AS INTEGER) AS version, title, location, salary_raw,
  min(scraped_at) AS valid_from,
  lead(min(scraped_at)) OVER (PARTITION BY job_link ORDER BY nth) AS valid_to,
  count(*) AS scrapes
FROM numbered
GROUP BY job_link, nth, title, location, salary_raw
