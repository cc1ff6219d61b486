WITH cells AS ${_cells},
pairs(x_column, hue_column) AS (VALUES
    ('family_income', 'school_type'), ('motivation_level', 'parental_involvement'),
    ('family_income', 'learning_disabilities'), ('teacher_quality', 'school_type'),
    ('peer_influence', 'motivation_level'), ('hours_studied', 'school_type'),
    ('internet_access', 'school_type'), ('tutoring_sessions', 'school_type')
)
SELECT gender AS cohort, x_column, hue_column, x.cell AS x_value, hue.cell AS hue_value,
    count(*) AS students
FROM ${cohort_extract} s
JOIN cells x ON x.student_id = s.student_id
JOIN pairs ON x.column_name = x_column
JOIN cells hue ON hue.student_id = s.student_id AND hue.column_name = hue_column
GROUP BY ALL
