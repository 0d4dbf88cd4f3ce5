-- uses: posting_skills
SELECT
  location,
  skill,
  count(*) AS postings,
  count(*) / at_location AS share,
  CAST(row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, skill) AS INTEGER) AS place
FROM posting_skills
JOIN postings USING (job_id)
JOIN (SELECT location, count(*) AS at_location FROM postings GROUP BY ALL) USING (location)
GROUP BY location, skill, at_location
QUALIFY place <= 10
