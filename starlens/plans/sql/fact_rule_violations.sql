SELECT * EXCLUDE (student_dim_id), concat_ws(',',
    if(hours_studied < 0, 'hours_studied', NULL),
    if(attendance < 0, 'attendance', NULL),
    if(sleep_hours < 0, 'sleep_hours', NULL),
    if(previous_scores < 0, 'previous_scores', NULL),
    if(exam_score < 0, 'exam_score', NULL),
    if(tutoring_id < 0, 'tutoring_id', NULL),
    if(teacher_id < 0, 'teacher_id', NULL),
    if(school_id < 0, 'school_id', NULL),
    if(resource_id < 0, 'resource_id', NULL),
    if(motivation_id < 0, 'motivation_id', NULL),
    if(lower(gender) NOT IN ('male', 'female'), 'gender', NULL),
    if(family_income NOT IN (20000, 50000, 100000), 'family_income', NULL),
    if(lower(peer_influence) NOT IN ('positive', 'neutral', 'negative', 'some'), 'peer_influence', NULL),
    if(lower(learning_disabilities) NOT IN ('yes', 'no', 'none'), 'learning_disabilities', NULL),
    if(distance_from_home NOT IN (5, 10, 20), 'distance_from_home', NULL)
) AS broken_rules
FROM fact_exam
WHERE broken_rules <> ''
