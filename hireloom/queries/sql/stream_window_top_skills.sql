-- uses: scrape_skills
SELECT
  window_start,
  role_family,
  skill,
  count(DISTINCT job_link) AS listings,
  CAST(row_number() OVER (
    PARTITION BY window_start, role_family ORDER BY count(DISTINCT job_link) DESC, skill
  ) AS INTEGER) AS place
FROM (
  SELECT
    scrape_id, job_link, role_family, scrape_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
  FROM scrapes WHERE job_link <> ''
)
JOIN scrape_skills USING (scrape_id)
GROUP BY window_start, role_family, skill
QUALIFY place <= 10
