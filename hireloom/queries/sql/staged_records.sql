-- uses: clean_records
WITH read AS (
  SELECT
    *,
    regexp_extract(lower(date_text), '([0-9]+) *\+? *day', 1) AS days,
    CASE WHEN regexp_matches(date_text, '[0-9]{4}') AND NOT contains(date_text, '0000') THEN
      CAST(try_strptime(date_text, [
        '%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%b %d, %Y', '%B %d, %Y', '%d-%b-%Y'
      ]) AS DATE)
    END AS calendar_date
  FROM clean_records
)
SELECT
  row_no, scrape_id, scraped_at, received_at, seen_on,
  left(sha256(concat_ws('|', title, company, location, date_text, links)), 16) AS job_id,
  title, company, location,
  CASE WHEN NOT isnan(rating) THEN rating END AS rating,
  CASE
    WHEN date_text = '' THEN 'blank'
    WHEN regexp_matches(lower(date_text), 'today|just posted') THEN 'today'
    WHEN days <> '' THEN 'days'
    WHEN calendar_date IS NOT NULL THEN 'calendar'
    ELSE 'unparsed'
  END AS date_rule,
  CASE
    WHEN date_rule = 'today' THEN seen_on
    WHEN date_rule = 'calendar' THEN calendar_date
    WHEN TRY_CAST(days AS INTEGER) <= seen_on - DATE '0001-01-01'
      THEN seen_on - TRY_CAST(days AS INTEGER)
  END AS posted_date,
  date_text AS posted_date_raw,
  salary AS salary_raw,
  links AS job_link,
  description AS description_short,
  descriptions AS description_full,
  CASE
    WHEN lower(title) LIKE '%data engineer%' THEN 'data_engineer'
    WHEN regexp_matches(lower(title), '(data|business) analyst') THEN 'data_analyst'
    WHEN lower(title) LIKE '%data scientist%' THEN 'data_scientist'
    WHEN lower(title) LIKE '%machine learning%' THEN 'ml_engineer'
    WHEN regexp_matches(lower(title), 'bi |business intelligence') THEN 'bi'
    ELSE 'other'
  END AS role_family,
  lower(title || ' ' || descriptions) AS text
FROM read
