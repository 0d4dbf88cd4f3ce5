-- uses: postings
SELECT job_id, word, lead(word) OVER (PARTITION BY job_id ORDER BY nth) AS next_word
FROM (
  SELECT job_id, unnest(words) AS word, generate_subscripts(words, 1) AS nth
  FROM (SELECT job_id, regexp_extract_all(text, '[\p{L}\p{N}_]{2,}') AS words FROM postings)
)
WHERE word NOT IN (SELECT word FROM stop_words)
