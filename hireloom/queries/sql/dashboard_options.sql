-- uses: view_mentions, distinct_roles, date_bounds
SELECT
  filter_id,
  (
    SELECT concat_ws(', ', 'all', string_agg(role_family, ', ' ORDER BY role_family))
    FROM distinct_roles
  ) AS roles,
  (SELECT min_date FROM date_bounds) AS min_date,
  (SELECT max_date FROM date_bounds) AS max_date,
  coalesce(string_agg(DISTINCT skill, ', ' ORDER BY skill), '') AS skills
FROM saved_filters LEFT JOIN view_mentions USING (filter_id)
GROUP BY filter_id
