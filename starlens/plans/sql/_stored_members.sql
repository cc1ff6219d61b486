SELECT 'dim_student' AS dimension, * RENAME (student_dim_id AS member_id) FROM dim_student
UNION ALL BY NAME
SELECT 'dim_tutoring' AS dimension, * RENAME (tutoring_id AS member_id) FROM dim_tutoring
UNION ALL BY NAME
SELECT 'dim_teacher' AS dimension, * RENAME (teacher_id AS member_id) FROM dim_teacher
UNION ALL BY NAME
SELECT 'dim_school' AS dimension, * RENAME (school_id AS member_id) FROM dim_school
UNION ALL BY NAME
SELECT 'dim_resources' AS dimension, * RENAME (resource_id AS member_id) FROM dim_resources
UNION ALL BY NAME
SELECT 'dim_motivation' AS dimension, * RENAME (motivation_id AS member_id) FROM dim_motivation
