-- uses: scrape_skills
WITH seen AS (
  SELECT scrape_id, job_link, CAST(date_trunc('week', scrape_date) AS DATE) AS week
  FROM scrapes WHERE job_link <> ''
),
shares AS (
  SELECT week, skill, count(DISTINCT job_link) AS listings, listings / in_week AS share
  FROM seen
  JOIN scrape_skills USING (scrape_id)
  JOIN (SELECT week, count(DISTINCT job_link) AS in_week FROM seen GROUP BY week) USING (week)
  GROUP BY week, skill, in_week
)
SELECT this.*, this.share / earlier.share AS growth
FROM shares this
LEFT JOIN shares earlier ON earlier.skill = this.skill AND earlier.week = this.week - 7
