SELECT *,
    ((previous_scores + exam_score) * 0.5)::DOUBLE AS average_score,
    CASE WHEN previous_scores IS NULL OR previous_scores NOT BETWEEN 0 AND 101 THEN 'Out of Range'
        WHEN previous_scores > 75 THEN 'high' WHEN previous_scores > 50 THEN 'medium' ELSE 'low'
    END AS score_category,
    CASE WHEN exam_score IS NULL OR exam_score NOT BETWEEN 0 AND 101 THEN 'Out of Range'
        WHEN exam_score > 75 THEN 'High' WHEN exam_score > 50 THEN 'Medium' ELSE 'Low'
    END AS exam_score_category
FROM student_staging
