-- The final sheet with each label trimmed, and null if nothing is left.
SELECT posting_id, title, location, description, nullif(regexp_replace(
  role_family_label,
  '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS role_family_label
FROM reviewed_labels
