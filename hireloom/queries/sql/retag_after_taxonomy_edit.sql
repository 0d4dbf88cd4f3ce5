-- uses: extract_skills
WITH retagged AS (
  SELECT job_id, skill, category
  FROM postings JOIN taxonomy_entries ON revised AND CASE WHEN contains(text, skill)
    THEN regexp_matches(text, '(^|[^a-z0-9])' || regexp_escape(skill) || '([^a-z0-9]|$)') END
)
SELECT *, 'added' AS change FROM (FROM retagged EXCEPT FROM extract_skills)
UNION ALL
SELECT *, 'removed' FROM (FROM extract_skills EXCEPT FROM retagged)
