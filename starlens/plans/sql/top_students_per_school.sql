SELECT school,
    (row_number() OVER (PARTITION BY school ORDER BY average DESC, student_id))::INTEGER AS position,
    student_id, average::DOUBLE AS average_score
FROM (
    SELECT *,
        (coalesce(previous_scores, exam_score) + coalesce(exam_score, previous_scores)) * 0.5 AS average
    FROM student_staging
)
WHERE school IS NOT NULL AND average IS NOT NULL
QUALIFY position <= 5
