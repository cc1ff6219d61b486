SELECT min(student_id) AS student_id, * EXCLUDE (student_id), count(*) AS copies
FROM student_staging
GROUP BY ALL
