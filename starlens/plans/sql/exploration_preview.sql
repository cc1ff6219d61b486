SELECT student_id, previous_scores, exam_score, average_score, score_category, exam_score_category
FROM ${exploration_dataset}
ORDER BY student_id
LIMIT 5
