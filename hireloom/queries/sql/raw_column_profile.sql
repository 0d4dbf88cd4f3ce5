WITH cells AS (
  SELECT
    column_name,
    value,
    trim(regexp_replace(coalesce(value, ''), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS cleaned
  FROM raw_job_postings UNPIVOT INCLUDE NULLS (
    value FOR column_name
    IN (title, company, location, date_text, salary, description, links, descriptions)
  )
)
SELECT
  column_name,
  count(*) FILTER (value IS NULL) AS null_rows,
  count(*) FILTER (value IS NOT NULL AND cleaned = '') AS blank_rows,
  count(*) FILTER (cleaned <> '' AND cleaned <> value) AS respaced_rows,
  count(*) FILTER (cleaned <> '' AND cleaned = value) AS clean_rows,
  count(DISTINCT nullif(cleaned, '')) AS distinct_values,
  max(length(cleaned)) AS max_length
FROM cells
GROUP BY column_name
