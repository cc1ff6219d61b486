-- The members that the six dimensions should have, without their keys.
WITH clean AS ${staging_clean},
codes AS (WITH student_staging AS (FROM clean) FROM ${ordinal_encoding})
SELECT DISTINCT 'dim_student' AS dimension, gender, income_filled AS family_income, peer_influence,
    lower(learning_disabilities) AS learning_disabilities, distance_filled AS distance_from_home
FROM clean JOIN codes USING (student_id)
UNION BY NAME SELECT 'dim_tutoring' AS dimension, tutoring_sessions FROM clean
UNION BY NAME SELECT 'dim_teacher' AS dimension, teacher_quality FROM clean
UNION BY NAME SELECT 'dim_school' AS dimension, school_type FROM clean
UNION BY NAME SELECT 'dim_resources' AS dimension, access_to_resources, parental_involvement FROM clean
UNION BY NAME SELECT 'dim_motivation' AS dimension, motivation_level FROM clean
