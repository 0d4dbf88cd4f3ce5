-- uses: view_mentions
SELECT filter_id, role_family, skill, count(*) AS mentions
FROM view_mentions
GROUP BY filter_id, role_family, skill
QUALIFY row_number() OVER (PARTITION BY filter_id, role_family ORDER BY count(*) DESC, skill) <= 10
