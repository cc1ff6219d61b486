SELECT 'exploration' AS path, gender, count(*) AS students, avg(exam_score) AS mean_score
FROM ${complete_students}
GROUP BY ALL
UNION ALL
SELECT 'warehouse', gender, count(*), avg(exam_score)
FROM ${staging_clean}
GROUP BY ALL
