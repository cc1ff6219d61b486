-- A cleaned student always has a member, which is spelt as the lowest stored one if there is any.
WITH corrected AS (SELECT * EXCLUDE (last_change_id) FROM ${staging_apply_changes}),
accepted AS (WITH student_staging AS (FROM corrected) FROM ${warehouse_rebuild})
SELECT a.* REPLACE (
        coalesce(t.spelling, a.teacher_quality) AS teacher_quality,
        coalesce(s.spelling, a.school_type) AS school_type,
        coalesce(r.access, a.access_to_resources) AS access_to_resources,
        coalesce(r.involvement, a.parental_involvement) AS parental_involvement,
        coalesce(m.spelling, a.motivation_level) AS motivation_level
    ),
    if(student_id IN (SELECT student_id FROM fact_exam), 'updated', 'inserted') AS origin
FROM accepted a
LEFT JOIN (
    SELECT arg_min(teacher_quality, teacher_id) AS spelling FROM dim_teacher
    GROUP BY lower(teacher_quality)
) t ON lower(t.spelling) = a.teacher_quality
LEFT JOIN (
    SELECT arg_min(school_type, school_id) AS spelling FROM dim_school GROUP BY lower(school_type)
) s ON lower(s.spelling) = a.school_type
LEFT JOIN (
    SELECT arg_min(access_to_resources, resource_id) AS access,
        arg_min(parental_involvement, resource_id) AS involvement
    FROM dim_resources GROUP BY lower(access_to_resources), lower(parental_involvement)
) r ON lower(r.access) = a.access_to_resources AND lower(r.involvement) = a.parental_involvement
LEFT JOIN (
    SELECT arg_min(motivation_level, motivation_id) AS spelling FROM dim_motivation
    GROUP BY lower(motivation_level)
) m ON lower(m.spelling) = a.motivation_level
UNION ALL BY NAME
SELECT * EXCLUDE (tutoring_id, teacher_id, school_id, resource_id, motivation_id, student_dim_id),
    (student_dim_id IN (SELECT student_dim_id FROM dim_student)) IS TRUE AS has_profile,
    'kept' AS origin
FROM (FROM ${fact_purge_incomplete} ANTI JOIN accepted USING (student_id))
LEFT JOIN dim_tutoring USING (tutoring_id)
LEFT JOIN dim_teacher USING (teacher_id)
LEFT JOIN dim_school USING (school_id)
LEFT JOIN dim_resources USING (resource_id)
LEFT JOIN dim_motivation USING (motivation_id)
