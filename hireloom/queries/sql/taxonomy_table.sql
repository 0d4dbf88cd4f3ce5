-- uses: taxonomy_entries
SELECT category, skill FROM taxonomy_entries WHERE NOT revised
