-- uses: trimmed_labels
SELECT * FROM trimmed_labels WHERE role_family_label IS NOT NULL
