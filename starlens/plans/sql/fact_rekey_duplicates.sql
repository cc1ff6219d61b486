WITH survivors AS (
    SELECT dimension, unnest(ids) AS id, list_min(ids) AS survivor
    FROM (SELECT * EXCLUDE (member_id), list(member_id) AS ids FROM ${_folded_members} GROUP BY ALL)
), found AS (
    SELECT *, [tutoring_id, teacher_id, school_id, resource_id, motivation_id, student_dim_id] AS was, [
        (SELECT survivor FROM survivors WHERE dimension = 'dim_tutoring' AND id = tutoring_id),
        (SELECT survivor FROM survivors WHERE dimension = 'dim_teacher' AND id = teacher_id),
        (SELECT survivor FROM survivors WHERE dimension = 'dim_school' AND id = school_id),
        (SELECT survivor FROM survivors WHERE dimension = 'dim_resources' AND id = resource_id),
        (SELECT survivor FROM survivors WHERE dimension = 'dim_motivation' AND id = motivation_id),
        (SELECT survivor FROM survivors WHERE dimension = 'dim_student' AND id = student_dim_id)
    ] AS lowest
    FROM fact_exam
)
SELECT * EXCLUDE (was, lowest, ids) REPLACE (
        ids[1] AS tutoring_id, ids[2] AS teacher_id, ids[3] AS school_id, ids[4] AS resource_id,
        ids[5] AS motivation_id, ids[6] AS student_dim_id
    ),
    len([i FOR i IN range(1, 7) IF ids[i] <> was[i]])::INTEGER AS changed_ids
FROM (SELECT *, [coalesce(lowest[i], was[i]) FOR i IN range(1, 7)] AS ids FROM found)
