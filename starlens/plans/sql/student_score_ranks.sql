SELECT student_id, school, exam_score,
    rank() OVER (ORDER BY exam_score DESC) AS overall_rank,
    rank() OVER (PARTITION BY school ORDER BY exam_score DESC) AS school_rank,
    100 * cume_dist() OVER (ORDER BY exam_score) AS percentile
FROM student_staging
WHERE exam_score IS NOT NULL
