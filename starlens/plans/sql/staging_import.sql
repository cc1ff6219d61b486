SELECT line_id, row_number() OVER (ORDER BY line_id) AS student_id,
    * EXCLUDE (line_id, file_name, verdict)
FROM ${_student_lines}
WHERE verdict = 'accepted'
