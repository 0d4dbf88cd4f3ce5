-- The markers for missing values come back as null, and everything else unchanged.
SELECT
  CASE WHEN COLUMNS(*) NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
  ) THEN COLUMNS(*) END
FROM draft_labels
