SELECT school, count(*) AS students, count(exam_score) AS scored, avg(exam_score) AS mean_score
FROM ${staging_apply_changes}
GROUP BY school
