SELECT m.dimension, member_id, nullif(lowest, member_id) AS repeats, count(key_value) AS facts
FROM (
    SELECT dimension, unnest(ids) AS member_id, list_min(ids) AS lowest
    FROM (SELECT * EXCLUDE (member_id), list(member_id) AS ids FROM ${_folded_members} GROUP BY ALL)
) m
LEFT JOIN (
    FROM fact_exam UNPIVOT (key_value FOR dimension IN (
        student_dim_id AS dim_student, tutoring_id AS dim_tutoring, teacher_id AS dim_teacher,
        school_id AS dim_school, resource_id AS dim_resources, motivation_id AS dim_motivation
    ))
) k ON k.dimension = m.dimension AND key_value = member_id
GROUP BY ALL
