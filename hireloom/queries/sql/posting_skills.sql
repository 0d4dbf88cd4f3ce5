-- uses: extract_skills
SELECT DISTINCT job_id, skill FROM extract_skills
