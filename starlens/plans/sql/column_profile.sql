SELECT position, column_name,
    if(position IN (SELECT position FROM ${_numeric_names}), 'numeric', 'categorical') AS kind,
    count(cell) AS non_nulls, count(student_id) - count(cell) AS nulls,
    count(DISTINCT cell) AS distinct_values, count(student_id) AS total_rows,
    (SELECT count(*) FROM ${complete_students}) AS complete_rows
FROM ${_attribute_names} LEFT JOIN ${_cells} USING (position, column_name)
GROUP BY position, column_name
