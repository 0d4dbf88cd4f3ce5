-- uses: posting_skills
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY skill) AS alone FROM posting_skills)
SELECT
  a.skill AS skill_a,
  b.skill AS skill_b,
  count(*) AS postings,
  count(*) * (SELECT count(*) FROM postings) / (a.alone * b.alone) AS lift,
  count(*) / (a.alone + b.alone - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.alone, b.alone
