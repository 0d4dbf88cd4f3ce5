-- Both taxonomies, flattened.
SELECT DISTINCT
  revised,
  category,
  lower(regexp_replace(entry, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'))
    AS skill
FROM (
  SELECT false AS revised, category, unnest(skills) AS entry FROM skill_taxonomy
  UNION ALL
  SELECT true, category, unnest(skills) FROM revised_taxonomy
)
WHERE skill <> ''
