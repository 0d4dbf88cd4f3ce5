-- uses: training_summary
WITH shares AS (
  SELECT
    role_family_label,
    count(*) AS labeled_rows,
    (SELECT train_rows FROM training_summary) AS train,
    (SELECT count(*) FROM training_set) AS total
  FROM training_set
  GROUP BY role_family_label
),
quotas AS (
  SELECT
    *,
    train * labeled_rows // total + CAST(
      row_number() OVER (ORDER BY train * labeled_rows % total DESC, role_family_label)
        <= train - sum(train * labeled_rows // total) OVER () AS BIGINT) AS train_rows
  FROM shares
)
SELECT
  role_family_label,
  labeled_rows,
  train_rows,
  train / (count(nullif(train_rows, 0)) OVER () * nullif(train_rows, 0)) AS weight
FROM quotas
