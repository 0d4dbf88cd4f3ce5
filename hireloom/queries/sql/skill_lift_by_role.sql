-- uses: posting_skills
SELECT
  role_family,
  skill,
  count(*) AS postings,
  count(*) / in_role AS share,
  share / (with_skill / (SELECT count(*) FROM postings)) AS lift
FROM posting_skills
JOIN postings USING (job_id)
JOIN (SELECT role_family, count(*) AS in_role FROM postings GROUP BY ALL) USING (role_family)
JOIN (SELECT skill, count(*) AS with_skill FROM posting_skills GROUP BY ALL) USING (skill)
GROUP BY role_family, skill, in_role, with_skill
