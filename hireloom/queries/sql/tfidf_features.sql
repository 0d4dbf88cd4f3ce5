-- uses: term_vocabulary
SELECT
  job_id,
  term,
  occurrences * idf / sqrt(sum((occurrences * idf) ^ 2) OVER (PARTITION BY job_id)) AS weight
FROM text_terms JOIN term_vocabulary USING (term)
