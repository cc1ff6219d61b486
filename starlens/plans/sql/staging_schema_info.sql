WITH described AS (
    SELECT (row_number() OVER ())::INTEGER AS position, column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE student_staging)
)
SELECT described.*, non_nulls, total_rows - non_nulls AS nulls, total_rows,
    (count(*) OVER ())::INTEGER AS total_columns
FROM (SELECT count(COLUMNS(*)), count(*) AS total_rows FROM student_staging)
UNPIVOT (non_nulls FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
JOIN described USING (column_name)
