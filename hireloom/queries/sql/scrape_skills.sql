-- uses: scrapes, taxonomy_table
SELECT scrape_id, skill, category
FROM scrapes JOIN taxonomy_table ON CASE WHEN contains(text, skill)
  THEN regexp_matches(text, '(^|[^a-z0-9])' || regexp_escape(skill) || '([^a-z0-9]|$)') END
