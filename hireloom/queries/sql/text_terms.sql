-- uses: posting_words
SELECT job_id, term, count(*) AS occurrences
FROM (SELECT job_id, unnest([word, word || ' ' || next_word]) AS term FROM posting_words)
WHERE term IS NOT NULL
GROUP BY ALL
