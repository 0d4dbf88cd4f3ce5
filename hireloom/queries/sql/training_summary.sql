-- uses: training_set
SELECT
  count(*) AS labeled_rows,
  count(DISTINCT posting_id) AS postings,
  coalesce(string_agg(DISTINCT role_family_label, ', ' ORDER BY role_family_label), '') AS classes,
  count(*) - (count(*) + 4) // 5 AS train_rows,
  (count(*) + 4) // 5 AS test_rows,
  '80/20' AS split
FROM training_set
