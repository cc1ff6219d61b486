SELECT student_id,
    coalesce(
        COLUMNS('hours_studied|attendance|sleep_hours|previous_scores'),
        round(
            avg((COLUMNS('hours_studied|attendance|sleep_hours|previous_scores') * 100)::INT) OVER ()
        ) / 100
    )::DECIMAL(5, 2),
    coalesce(tutoring_sessions, round(avg(tutoring_sessions) OVER ()))::INTEGER AS tutoring_sessions,
    exam_score,
    (
        (s.hours_studied IS NULL AND count(s.hours_studied) OVER () > 0)::INTEGER
        + (s.attendance IS NULL AND count(s.attendance) OVER () > 0)::INTEGER
        + (s.sleep_hours IS NULL AND count(s.sleep_hours) OVER () > 0)::INTEGER
        + (s.previous_scores IS NULL AND count(s.previous_scores) OVER () > 0)::INTEGER
        + (s.tutoring_sessions IS NULL AND count(s.tutoring_sessions) OVER () > 0)::INTEGER
    ) AS filled
FROM student_staging s
