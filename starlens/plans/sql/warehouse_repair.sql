-- Each stage shadows the stored tables with what the stage before it left.
WITH survivors AS (
    SELECT dimension, member_id
    FROM (SELECT * EXCLUDE (member_id), min(member_id) AS member_id FROM ${_folded_members} GROUP BY ALL)
), members AS (FROM ${_stored_members} SEMI JOIN survivors USING (dimension, member_id)),
rekeyed AS (SELECT * EXCLUDE (changed_ids) FROM ${fact_rekey_duplicates}),
repaired AS (
    WITH dim_student AS (
        SELECT member_id AS student_dim_id, gender, family_income, peer_influence,
            learning_disabilities, distance_from_home
        FROM members WHERE dimension = 'dim_student'
    ), dim_tutoring AS (
        SELECT member_id AS tutoring_id, tutoring_sessions FROM members WHERE dimension = 'dim_tutoring'
    ), dim_teacher AS (
        SELECT member_id AS teacher_id, teacher_quality FROM members WHERE dimension = 'dim_teacher'
    ), dim_school AS (
        SELECT member_id AS school_id, school_type FROM members WHERE dimension = 'dim_school'
    ), dim_resources AS (
        SELECT member_id AS resource_id, access_to_resources, parental_involvement
        FROM members WHERE dimension = 'dim_resources'
    ), dim_motivation AS (
        SELECT member_id AS motivation_id, motivation_level
        FROM members WHERE dimension = 'dim_motivation'
    ), filled AS (
        WITH fact_exam AS (FROM rekeyed) SELECT * EXCLUDE (status) FROM ${fact_profile_backfill}
    ), purged AS (WITH fact_exam AS (FROM filled) FROM ${fact_purge_incomplete})
    FROM (WITH fact_exam AS (FROM purged) FROM ${warehouse_validate})
)
SELECT check_name, table_name, stored.row_count AS count_before, repaired.row_count AS count_after,
    repaired.passed
FROM ${warehouse_validate} stored JOIN repaired USING (check_name, table_name)
