-- uses: standardize_labels, recode_labels
SELECT 'standardized' AS mapping, role_family_label, count(*) AS sheet_rows
FROM standardize_labels GROUP BY role_family_label
UNION ALL
SELECT 'recoded', role_family_label, count(*) FROM recode_labels GROUP BY role_family_label
