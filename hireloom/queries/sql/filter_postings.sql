-- uses: postings
WITH views AS (
  SELECT *, lower(regexp_replace(
    coalesce(location_text, ''),
    '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS wanted
  FROM saved_filters
)
SELECT filter_id, job_id, role_family, location, posted_date
FROM views JOIN postings ON contains(lower(location), wanted)
WHERE coalesce(role_choice, 'all') IN ('all', role_family)
  AND (
    start_date IS NULL OR end_date IS NULL OR posted_date BETWEEN start_date AND end_date
    OR (SELECT count(posted_date) FROM postings) = 0
  )
