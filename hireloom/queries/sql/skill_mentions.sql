-- uses: extract_skills
SELECT job_id, skill, category, role_family, posted_date
FROM extract_skills JOIN postings USING (job_id)
