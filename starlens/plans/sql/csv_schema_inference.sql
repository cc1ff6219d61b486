SELECT position, column_name,
    CASE
        WHEN bool_or(NOT is_number) THEN 'text'
        WHEN bool_and(NOT contains(cell, '.')) THEN 'integer'
        ELSE 'decimal'
    END AS kind,
    count(cell) AS present,
    count(line_id) - count(cell) AS missing,
    count(*) FILTER (NOT is_number) AS non_numbers
FROM ${_attribute_names} LEFT JOIN ${_untyped_cells} USING (position, column_name)
GROUP BY position, column_name
