-- uses: postings
SELECT job_id AS posting_id, title, location, description_full AS description FROM postings
