-- uses: postings
SELECT DISTINCT role_family FROM postings
