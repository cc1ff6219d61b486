-- One row per complete student and numeric variable. In thousandths, every value is whole.
SELECT student_id, column_name, round(value * 1000) AS thousandths
FROM ${exploration_dataset} UNPIVOT (value FOR column_name IN (
    hours_studied, attendance, sleep_hours, previous_scores, tutoring_sessions,
    physical_activity_hw, exam_score, average_score
))
