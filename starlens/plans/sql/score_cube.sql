SELECT concat_ws(',',
        if(grouping(gender) = 0, 'gender', NULL),
        if(grouping(family_income) = 0, 'family_income', NULL),
        if(grouping(school_type) = 0, 'school_type', NULL),
        if(grouping(teacher_quality) = 0, 'teacher_quality', NULL),
        if(grouping(parental_involvement) = 0, 'parental_involvement', NULL)
    ) AS grouped_by,
    gender, family_income, school_type, teacher_quality, parental_involvement,
    count(*) AS students, avg(exam_score) AS mean_score,
    min(exam_score) AS min_score, max(exam_score) AS max_score
FROM (
    SELECT lower(gender) AS gender, family_income, lower(school_type) AS school_type,
        lower(teacher_quality) AS teacher_quality,
        lower(parental_involvement) AS parental_involvement, exam_score
    FROM fact_exam
    NATURAL LEFT JOIN dim_school
    NATURAL LEFT JOIN dim_teacher
    NATURAL LEFT JOIN dim_resources
)
GROUP BY CUBE (gender, family_income, school_type, teacher_quality, parental_involvement)
HAVING count(*) > 0
