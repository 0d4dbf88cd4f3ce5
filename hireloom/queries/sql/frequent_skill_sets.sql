-- uses: posting_skills
WITH RECURSIVE holders AS (
  SELECT job_id, CAST([] AS VARCHAR[]) AS members FROM postings
  UNION ALL
  SELECT job_id, list_append(members, skill)
  FROM holders JOIN posting_skills USING (job_id)
  WHERE skill > coalesce(members[-1], '')
  QUALIFY count(*) OVER (PARTITION BY members, skill)
    >= greatest(10, (SELECT count(*) FROM postings) / 100)
)
SELECT
  array_to_string(members, ', ') AS skills,
  CAST(len(members) AS INTEGER) AS set_size,
  count(*) AS postings,
  count(*) / (SELECT count(*) FROM postings) AS share
FROM holders
WHERE len(members) > 0
GROUP BY members
