-- uses: extract_skills
WITH facts AS (
  SELECT
    job_id, skill, company, role_family AS role, category AS kind,
    CASE
      WHEN contains(lower(location), 'hybrid') THEN 'hybrid'
      WHEN contains(lower(location), 'remote') THEN 'remote'
      WHEN location = '' THEN 'unknown'
      ELSE 'onsite'
    END AS mode
  FROM extract_skills JOIN postings USING (job_id)
)
SELECT
  CAST(grouping(role, mode, kind) AS INTEGER) AS level,
  coalesce(role, 'all') AS role_family,
  coalesce(mode, 'all') AS work_mode,
  coalesce(kind, 'all') AS category,
  count(*) AS mentions,
  count(DISTINCT job_id) AS postings,
  count(DISTINCT nullif(company, '')) AS companies,
  count(DISTINCT skill) AS skills
FROM facts
GROUP BY CUBE (role, mode, kind)
HAVING count(*) > 0
