-- uses: staged_records
SELECT
  *,
  seen_on AS scrape_date,
  epoch_us(received_at) - epoch_us(scraped_at) > 48 * 3600e6 AS is_late
FROM staged_records
WHERE scrape_id IS NOT NULL
