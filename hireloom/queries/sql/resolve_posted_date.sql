-- uses: staged_records
SELECT row_no, date_rule, posted_date FROM staged_records WHERE row_no IS NOT NULL
