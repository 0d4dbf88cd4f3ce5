-- uses: folded_labels
SELECT
  posting_id, title, location, description,
  CASE label
    WHEN 'bi' THEN 'bi_analyst' WHEN 'data_scientist' THEN 'ml_engineer' WHEN '' THEN 'other'
    ELSE label
  END AS role_family_label
FROM folded_labels
