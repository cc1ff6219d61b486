-- One row per field of the student lines that can be read without a schema; null if missing.
SELECT line_id, position, column_name,
    CASE WHEN f[position] NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN f[position] END AS cell,
    regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *') AS is_number
FROM ${_student_fields}, ${_attribute_names}
WHERE f IS NOT NULL AND NOT starts_with(line_text, 'Hours_Studied')
