SELECT student_id, hours_studied, attendance, sleep_hours, previous_scores, exam_score,
    tutoring_sessions, teacher_quality, school_type, access_to_resources, parental_involvement,
    motivation_level, gender, family_income, peer_influence, learning_disabilities, distance_from_home
FROM fact_exam
NATURAL JOIN dim_tutoring
NATURAL JOIN dim_teacher
NATURAL JOIN dim_school
NATURAL JOIN dim_resources
NATURAL JOIN dim_motivation
