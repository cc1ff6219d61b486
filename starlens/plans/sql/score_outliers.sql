SELECT student_id, school, exam_score,
    mean - 3 * deviation AS lower_bound,
    mean + 3 * deviation AS upper_bound,
    (exam_score - mean) / deviation AS z_score
FROM ${_judged},
    (SELECT avg(exam_score) AS mean, stddev_pop(exam_score) AS deviation FROM student_staging)
WHERE is_outlier
