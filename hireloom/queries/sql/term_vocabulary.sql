-- uses: text_terms
SELECT
  term,
  count(*) AS postings,
  ln((1 + (SELECT count(*) FROM postings)) / (1 + count(*))) + 1 AS idf
FROM text_terms
GROUP BY term
HAVING count(*) BETWEEN 2 AND 0.95 * (SELECT count(*) FROM postings)
