SELECT * FROM fact_exam WHERE COLUMNS(* EXCLUDE (student_dim_id)) IS NOT NULL
