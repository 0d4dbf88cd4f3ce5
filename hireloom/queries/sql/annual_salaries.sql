-- uses: postings
WITH amounts AS (
  SELECT
    job_id,
    string_split(lower(salary_raw), ' ')[-1] AS pay_period,
    unnest(regexp_extract_all(lower(salary_raw), '\$[0-9][0-9,]*(\.[0-9]+)?k?')) AS amount
  FROM postings
),
yearly AS (
  SELECT
    *,
    CAST(regexp_replace(amount, '[$,k]', '', 'g') AS DOUBLE)
      * if(ends_with(amount, 'k'), 1000, 1) * per_year AS dollars
  FROM amounts
  JOIN (VALUES ('hour', 2080), ('day', 260), ('week', 52), ('month', 12), ('year', 1))
    periods(pay_period, per_year) USING (pay_period)
)
SELECT
  job_id,
  pay_period,
  min(dollars) AS annual_low,
  max(dollars) AS annual_high,
  (annual_low + annual_high) / 2 AS annual_pay
FROM yearly
GROUP BY job_id, pay_period
