SELECT x_column, x, exam_score, count(*) AS students
FROM ${complete_students} UNPIVOT (x FOR x_column IN (hours_studied, sleep_hours))
GROUP BY ALL
