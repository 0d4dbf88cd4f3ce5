-- uses: training_set
WITH guesses AS (
  SELECT
    role_family_label AS truth,
    CASE role_family
      WHEN 'bi' THEN 'bi_analyst' WHEN 'data_scientist' THEN 'ml_engineer' ELSE role_family
    END AS guess
  FROM training_set JOIN postings ON posting_id = job_id
),
classes AS (
  SELECT
    label,
    count(*) FILTER (truth = label) AS support,
    count(*) FILTER (truth = guess) / greatest(count(*) FILTER (guess = label), 1) AS p,
    count(*) FILTER (truth = guess) / greatest(support, 1) AS r,
    coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
  FROM (SELECT *, unnest(list_distinct([truth, guess])) AS label FROM guesses)
  GROUP BY label
)
SELECT 'class' AS kind, label, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT 'macro', '', avg(p), avg(r), avg(f), CAST(sum(support) AS BIGINT) FROM classes
UNION ALL
SELECT
  'weighted', '', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
  CAST(sum(support) AS BIGINT)
FROM classes
UNION ALL
SELECT 'accuracy', '', avg(CAST(truth = guess AS INTEGER)) AS share, share, share, count(*)
FROM guesses
