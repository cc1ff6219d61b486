SELECT student_id, position, exam_score
FROM (SELECT student_id, row_number() OVER (ORDER BY student_id) - 1 AS position FROM student_staging)
JOIN ${complete_students} USING (student_id)
