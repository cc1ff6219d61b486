WITH accepted AS (FROM ${_staged_facts} WHERE COLUMNS(* EXCLUDE (student_dim_id)) IS NOT NULL)
SELECT *, 'updated' AS origin FROM accepted SEMI JOIN fact_exam USING (student_id)
UNION ALL SELECT *, 'inserted' FROM accepted ANTI JOIN fact_exam USING (student_id)
UNION ALL SELECT *, 'kept' FROM fact_exam ANTI JOIN accepted USING (student_id)
