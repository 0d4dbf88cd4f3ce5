-- uses: postings
SELECT min(posted_date) AS min_date, max(posted_date) AS max_date FROM postings
