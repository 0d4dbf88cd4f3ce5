-- uses: view_mentions
SELECT
  filter_id,
  skill,
  count(*) AS mentions,
  CAST(row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, skill) AS INTEGER) AS place
FROM view_mentions JOIN saved_filters USING (filter_id)
GROUP BY filter_id, top_n, skill
QUALIFY place <= coalesce(top_n, 20)
