SELECT student_id,
    (SELECT min(tutoring_id) FROM dim_tutoring d WHERE d.tutoring_sessions = s.tutoring_sessions)
        AS tutoring_id,
    (SELECT min(teacher_id) FROM dim_teacher d
        WHERE lower(d.teacher_quality) = lower(trim(s.teacher_quality, ' '))) AS teacher_id,
    (SELECT min(school_id) FROM dim_school d
        WHERE lower(d.school_type) = lower(trim(s.school_type, ' '))) AS school_id,
    (SELECT min(resource_id) FROM dim_resources d
        WHERE lower(d.access_to_resources) = lower(trim(s.access_to_resources, ' '))
            AND lower(d.parental_involvement) = lower(trim(s.parental_involvement, ' '))) AS resource_id,
    (SELECT min(motivation_id) FROM dim_motivation d
        WHERE lower(d.motivation_level) = lower(trim(s.motivation_level, ' '))) AS motivation_id,
    (SELECT min(student_dim_id) FROM dim_student d
        WHERE lower(d.gender) = lower(trim(s.gender, ' '))
            AND lower(d.peer_influence) = lower(trim(s.peer_influence, ' '))
            AND lower(d.learning_disabilities) = lower(s.learning_disabilities)
            AND d.family_income
                = MAP {'low': 20000, 'moderate': 50000, 'high': 100000}[lower(s.family_income)]
            AND d.distance_from_home
                = MAP {'near': 5, 'moderate': 10, 'far': 20}[lower(s.distance_from_home)]
    ) AS student_dim_id
FROM student_staging s
