-- One row per staged student and numeric attribute, nulls included.
SELECT student_id, school, score, column_name, value
FROM (SELECT *, exam_score AS score FROM student_staging)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    hours_studied, attendance, sleep_hours, previous_scores, tutoring_sessions,
    physical_activity_hw, exam_score
))
