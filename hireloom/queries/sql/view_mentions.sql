-- uses: filter_postings, extract_skills
SELECT * FROM filter_postings JOIN extract_skills USING (job_id)
