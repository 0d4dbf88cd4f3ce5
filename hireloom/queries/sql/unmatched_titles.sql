-- uses: postings
SELECT *, CAST(row_number() OVER (ORDER BY postings DESC, title) AS INTEGER) AS place
FROM (
  SELECT
    lower(title) AS title, count(*) AS postings, count(DISTINCT nullif(company, '')) AS companies
  FROM postings
  WHERE role_family = 'other' AND title <> ''
  GROUP BY 1
)
QUALIFY place <= 100
