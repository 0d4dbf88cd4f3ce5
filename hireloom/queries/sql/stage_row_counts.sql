-- uses: extract_skills
SELECT 'raw_job_postings' AS table_name, count(*) AS row_count, count(DISTINCT job_id) AS postings
FROM staged_records WHERE row_no IS NOT NULL
UNION ALL
SELECT 'stg_job_postings', count(*), count(DISTINCT job_id) FROM postings
UNION ALL
SELECT 'job_skills', count(*), count(DISTINCT job_id) FROM extract_skills
