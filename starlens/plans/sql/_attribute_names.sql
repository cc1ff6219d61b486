SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS position
FROM (SELECT [
    'hours_studied', 'attendance', 'parental_involvement', 'access_to_resources',
    'extracurricular_activities', 'sleep_hours', 'previous_scores', 'motivation_level',
    'internet_access', 'tutoring_sessions', 'family_income', 'teacher_quality', 'school_type',
    'peer_influence', 'physical_activity_hw', 'learning_disabilities', 'parental_education_level',
    'distance_from_home', 'gender', 'exam_score'
] AS names)
