-- uses: skill_mentions
WITH kept AS (
  SELECT job_id FROM postings
  WHERE posted_date IS NOT NULL OR (SELECT count(posted_date) FROM postings) = 0
),
shown AS (SELECT * FROM skill_mentions JOIN kept USING (job_id))
SELECT 'metrics' AS panel, '' AS series, 'jobs' AS item, count(*) AS amount FROM kept
UNION ALL
SELECT 'metrics', '', 'mentions', count(*) FROM shown
UNION ALL
SELECT 'metrics', '', 'unique_skills', count(DISTINCT skill) FROM shown
UNION ALL
(SELECT 'top_skills', '', skill, count(*) FROM shown GROUP BY skill ORDER BY 4 DESC, 3 LIMIT 20)
UNION ALL
SELECT 'trend', skill, CAST(posted_date AS VARCHAR), count(*)
FROM shown
WHERE skill = (SELECT min(skill) FROM shown) AND posted_date IS NOT NULL
GROUP BY skill, posted_date
UNION ALL
SELECT 'by_role', role_family, skill, count(*)
FROM shown
GROUP BY role_family, skill
QUALIFY row_number() OVER (PARTITION BY role_family ORDER BY count(*) DESC, skill) <= 10
