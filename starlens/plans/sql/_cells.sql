-- One row per staged student and attribute, as text, nulls included.
SELECT student_id, score, column_name, position, cell
FROM (
    SELECT student_id, exam_score AS score, COLUMNS(* EXCLUDE (student_id, school))::VARCHAR
    FROM student_staging
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (student_id, score))))
JOIN ${_attribute_names} USING (column_name)
