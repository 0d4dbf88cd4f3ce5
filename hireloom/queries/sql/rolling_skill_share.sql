-- uses: posting_skills
WITH days AS (
  SELECT posted_date, count(*) AS volume FROM postings WHERE posted_date IS NOT NULL GROUP BY ALL
),
daily AS (
  SELECT skill, posted_date, count(*) AS found
  FROM posting_skills JOIN postings USING (job_id)
  WHERE posted_date IS NOT NULL
  GROUP BY ALL
),
grid AS (SELECT *, unnest((SELECT list(DISTINCT skill) FROM daily)) AS skill FROM days)
SELECT
  skill,
  posted_date,
  coalesce(found, 0) AS postings,
  CAST(sum(coalesce(found, 0)) OVER week AS BIGINT) AS postings_7d,
  CAST(sum(volume) OVER week AS BIGINT) AS all_postings_7d,
  postings_7d / all_postings_7d AS share_7d
FROM grid LEFT JOIN daily USING (skill, posted_date)
WINDOW week AS (PARTITION BY skill ORDER BY posted_date RANGE INTERVAL 6 DAYS PRECEDING)
