SELECT * EXCLUDE (is_outlier) REPLACE (
    coalesce(attendance, 0)::DECIMAL(5, 2) AS attendance,
    coalesce(hours_studied, round(avg((hours_studied * 100)::INT) OVER ()) / 100)::DECIMAL(5, 2)
        AS hours_studied,
    coalesce(sleep_hours, round(avg((sleep_hours * 100)::INT) OVER ()) / 100)::DECIMAL(5, 2)
        AS sleep_hours,
    coalesce(previous_scores, round(avg((previous_scores * 100)::INT) OVER ()) / 100)::DECIMAL(5, 2)
        AS previous_scores,
    coalesce(tutoring_sessions, round(avg(tutoring_sessions) OVER ()))::INTEGER AS tutoring_sessions,
    CASE lower(gender) WHEN 'femlae' THEN 'female' WHEN 'mlae' THEN 'male'
        ELSE trim(lower(gender), ' ') END AS gender,
    trim(lower(school_type), ' ') AS school_type,
    trim(lower(parental_involvement), ' ') AS parental_involvement,
    trim(lower(access_to_resources), ' ') AS access_to_resources,
    trim(lower(extracurricular_activities), ' ') AS extracurricular_activities,
    trim(lower(motivation_level), ' ') AS motivation_level,
    trim(lower(internet_access), ' ') AS internet_access,
    trim(lower(teacher_quality), ' ') AS teacher_quality,
    trim(lower(peer_influence), ' ') AS peer_influence
)
FROM ${_judged}
WHERE NOT is_outlier
