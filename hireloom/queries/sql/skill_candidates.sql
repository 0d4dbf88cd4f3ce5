-- uses: posting_words, taxonomy_table
WITH contacts AS (
  SELECT job_id, word, next_word AS neighbour FROM posting_words
  UNION ALL
  SELECT job_id, next_word, word FROM posting_words
)
SELECT
  word,
  count(DISTINCT job_id) AS beside_postings,
  anywhere AS postings,
  count(DISTINCT neighbour) AS neighbours,
  beside_postings / anywhere AS score
FROM contacts
JOIN (SELECT word, count(DISTINCT job_id) AS anywhere FROM posting_words GROUP BY word) USING (word)
WHERE neighbour IN (SELECT skill FROM taxonomy_table)
  AND word NOT IN (SELECT skill FROM taxonomy_table)
GROUP BY word, anywhere
HAVING beside_postings >= 3
