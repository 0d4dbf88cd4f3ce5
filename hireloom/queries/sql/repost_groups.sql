-- uses: postings, scrapes
WITH RECURSIVE signed AS (
  SELECT DISTINCT
    job_link,
    CASE WHEN '' NOT IN (title, company, location)
      THEN [lower(title), lower(company), lower(location)] END AS signature
  FROM (FROM postings UNION ALL BY NAME FROM scrapes)
  WHERE job_link <> ''
),
edges AS (
  SELECT DISTINCT a.job_link, b.job_link AS other FROM signed a JOIN signed b USING (signature)
),
reached AS (
  SELECT job_link, job_link AS origin FROM signed
  UNION
  SELECT other, origin FROM reached JOIN edges USING (job_link) WHERE origin < other
)
SELECT job_link, min(origin) AS group_link, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY job_link
