-- uses: extract_skills
SELECT DISTINCT skill FROM extract_skills
