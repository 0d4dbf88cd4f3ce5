-- uses: filter_postings, extract_skills
SELECT
  filter_id,
  count(DISTINCT job_id) AS jobs,
  count(skill) AS mentions,
  count(DISTINCT skill) AS unique_skills
FROM saved_filters
LEFT JOIN filter_postings USING (filter_id)
LEFT JOIN extract_skills USING (job_id)
GROUP BY filter_id
