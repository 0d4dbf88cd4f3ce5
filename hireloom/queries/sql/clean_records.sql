-- The records of the snapshot and the distinct scrapes, cleaned, with the day they were seen.
SELECT
  row_no, scrape_id, scraped_at, received_at, rating,
  coalesce(CAST(make_timestamp(epoch_us(scraped_at)) AS DATE), DATE '2022-11-20') AS seen_on,
  trim(regexp_replace(
    coalesce(COLUMNS('^(title|company|location|date_text|salary|descriptions?|links)$'), ''),
    '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS '\0'
FROM (SELECT * FROM raw_job_postings UNION ALL BY NAME SELECT DISTINCT * FROM posting_scrapes)
