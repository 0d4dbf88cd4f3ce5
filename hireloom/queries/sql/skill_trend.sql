-- uses: view_mentions
SELECT filter_id, posted_date, skill, count(*) AS mentions
FROM (
  SELECT * FROM view_mentions JOIN saved_filters USING (filter_id)
  QUALIFY skill = coalesce(chosen_skill, min(skill) OVER (PARTITION BY filter_id))
)
WHERE posted_date IS NOT NULL
GROUP BY ALL
