SELECT * FROM (
    SELECT student_id, hours_studied, attendance, sleep_hours, previous_scores, exam_score,
        tutoring_sessions, teacher_quality, school_type, access_to_resources, parental_involvement,
        motivation_level,
        coalesce(c.gender, '') AS gender,
        CASE trim(lower(c.family_income), ' ')
            WHEN 'low' THEN 20000 WHEN 'moderate' THEN 50000 WHEN 'high' THEN 100000 END AS family_income,
        coalesce(c.peer_influence, '') AS peer_influence,
        coalesce(trim(lower(c.learning_disabilities), ' '), '') AS learning_disabilities,
        CASE trim(lower(c.distance_from_home), ' ')
            WHEN 'near' THEN 5 WHEN 'moderate' THEN 10 WHEN 'far' THEN 20 END AS distance_from_home,
        c.gender || c.peer_influence || c.learning_disabilities IS NOT NULL
            AND NOT contains(c.family_income || c.distance_from_home, ' ') AS has_profile
    FROM ${staging_clean} c
)
WHERE COLUMNS(*) IS NOT NULL
