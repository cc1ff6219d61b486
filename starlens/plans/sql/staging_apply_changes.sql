SELECT *, NULL::BIGINT AS last_change_id
FROM student_staging ANTI JOIN student_changes USING (student_id)
UNION ALL BY NAME
SELECT * FROM ${stream_student_upsert}
