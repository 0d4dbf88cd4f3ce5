-- uses: posting_view
SELECT posting_id, trim(title || ' ' || description) AS text FROM posting_view
