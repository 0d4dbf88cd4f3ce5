-- The draft sheet with each label trimmed and lower-cased.
SELECT posting_id, title, location, description, lower(regexp_replace(
  coalesce(role_family_label, ''),
  '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS label
FROM draft_labels
