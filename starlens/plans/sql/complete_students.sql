SELECT * FROM student_staging WHERE COLUMNS(* EXCLUDE (student_id, school)) IS NOT NULL
