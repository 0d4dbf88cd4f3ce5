-- uses: staged_records
SELECT row_no, title, role_family FROM staged_records WHERE row_no IS NOT NULL
