SELECT column_name AS factor, label, count(*) AS students, avg(exam_score) AS mean_score
FROM ${_labels} SEMI JOIN ${complete_students} USING (student_id)
GROUP BY ALL
