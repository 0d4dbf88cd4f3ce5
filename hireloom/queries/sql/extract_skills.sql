-- uses: postings, taxonomy_table
SELECT job_id, skill, category
FROM postings JOIN taxonomy_table ON CASE WHEN contains(text, skill)
  THEN regexp_matches(text, '(^|[^a-z0-9])' || regexp_escape(skill) || '([^a-z0-9]|$)') END
