SELECT student_id, hours_studied, attendance, sleep_hours, previous_scores, exam_score,
    k.* EXCLUDE (student_id),
    coalesce(trim(lower(gender), ' '), '') AS gender,
    income_code AS family_income,
    coalesce(trim(lower(peer_influence), ' '), '') AS peer_influence,
    coalesce(trim(lower(learning_disabilities), ' '), '') AS learning_disabilities,
    distance_code AS distance_from_home
FROM student_staging
JOIN ${fact_key_lookup} k USING (student_id)
JOIN ${ordinal_encoding} USING (student_id)
