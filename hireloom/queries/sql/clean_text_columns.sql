-- uses: clean_records
SELECT row_no, title, company, location, rating, date_text, salary, description, links, descriptions
FROM clean_records
WHERE row_no IS NOT NULL
