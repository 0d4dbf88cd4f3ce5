-- uses: posting_skills
WITH roles AS (
  SELECT company, first(role_family ORDER BY found DESC, role_family) AS main_role
  FROM (SELECT company, role_family, count(*) AS found FROM postings GROUP BY ALL)
  GROUP BY company
),
favourites AS (
  SELECT company, array_to_string(list(skill ORDER BY found DESC, skill)[:3], ', ') AS listed
  FROM (
    SELECT company, skill, count(*) AS found
    FROM posting_skills JOIN postings USING (job_id) GROUP BY ALL
  )
  GROUP BY company
)
SELECT
  company,
  count(*) AS postings,
  count(DISTINCT nullif(location, '')) AS locations,
  avg(rating) AS mean_rating,
  max(posted_date) AS last_posted,
  main_role,
  coalesce(listed, '') AS top_skills
FROM postings JOIN roles USING (company) LEFT JOIN favourites USING (company)
WHERE company <> ''
GROUP BY ALL
