-- uses: drop_unlabeled, posting_text
SELECT posting_id, role_family_label, posting_view.location, text
FROM drop_unlabeled JOIN posting_view USING (posting_id) JOIN posting_text USING (posting_id)
