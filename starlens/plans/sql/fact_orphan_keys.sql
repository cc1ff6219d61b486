SELECT k.dimension, student_id, key_value
FROM fact_exam UNPIVOT INCLUDE NULLS (key_value FOR dimension IN (
    student_dim_id AS dim_student, tutoring_id AS dim_tutoring, teacher_id AS dim_teacher,
    school_id AS dim_school, resource_id AS dim_resources, motivation_id AS dim_motivation
)) k
ANTI JOIN ${_stored_members} m ON m.dimension = k.dimension AND member_id = key_value
