-- uses: extract_skills, scrape_skills, stream_stage_postings
SELECT job_id, scrape_id, title, salary_raw, posted_date, role_family, count(skill) AS mentions
FROM postings LEFT JOIN extract_skills USING (job_id)
GROUP BY ALL
UNION ALL
SELECT job_id, scrape_id, title, salary_raw, posted_date, role_family, count(skill)
FROM stream_stage_postings LEFT JOIN scrape_skills USING (scrape_id)
WHERE job_id NOT IN (SELECT job_id FROM postings)
GROUP BY ALL
