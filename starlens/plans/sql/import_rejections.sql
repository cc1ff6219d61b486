SELECT l.school, line_id, l.file_name, line_no, verdict AS rejection, line_text
FROM import_lines l JOIN ${_student_lines} USING (line_id)
WHERE verdict <> 'accepted'
