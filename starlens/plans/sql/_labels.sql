-- One row per staged student and non-null label.
SELECT student_id, school, exam_score, column_name, label
FROM student_staging UNPIVOT (label FOR column_name IN (
    parental_involvement, access_to_resources, extracurricular_activities, motivation_level,
    internet_access, family_income, teacher_quality, school_type, peer_influence,
    learning_disabilities, parental_education_level, distance_from_home, gender
))
