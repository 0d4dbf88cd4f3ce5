-- uses: folded_labels
SELECT
  posting_id, title, location, description,
  CASE
    WHEN label IN ('data analyst', 'analytics') THEN 'data_analyst'
    WHEN label IN ('business intelligence', 'bi analyst', 'business analyst') THEN 'bi_analyst'
    WHEN label IN ('data engineer', 'analytics engineer') THEN 'data_engineer'
    WHEN label IN ('machine learning engineer', 'ml engineer', 'data scientist') THEN 'ml_engineer'
    WHEN label IN (
      'software engineer', 'backend engineer', 'full stack engineer', 'full-stack engineer'
    ) THEN 'software_engineer'
    WHEN label IN ('product manager', 'product analytics', 'analytics pm') THEN 'pm_analytics'
    ELSE 'other'
  END AS role_family_label
FROM folded_labels
