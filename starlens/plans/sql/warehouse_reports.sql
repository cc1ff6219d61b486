WITH f AS (SELECT * REPLACE (lower(gender) AS gender) FROM fact_exam),
s AS (SELECT f.*, lower(school_type) AS school_type FROM f JOIN dim_school USING (school_id))
SELECT 'mean' AS report, NULL::VARCHAR AS group_1, NULL::VARCHAR AS group_2, avg(exam_score) AS value
FROM f
UNION ALL SELECT 'variance', NULL, NULL, var_pop(exam_score) FROM f
UNION ALL SELECT 'mean_high_income', NULL, NULL, avg(exam_score) FROM f WHERE family_income = 100000
UNION ALL SELECT 'mean_by_gender', gender, NULL, avg(exam_score) FROM f GROUP BY 2
UNION ALL SELECT 'mean_by_income', family_income::VARCHAR, NULL, avg(exam_score) FROM f GROUP BY 2
UNION ALL SELECT 'mean_by_school_type', school_type, NULL, avg(exam_score) FROM s GROUP BY 2
UNION ALL SELECT 'median_by_school_type', school_type, NULL, quantile_disc(exam_score, 0.5)
FROM (SELECT DISTINCT lower(school_type) AS school_type FROM dim_school) LEFT JOIN s USING (school_type)
GROUP BY 2
UNION ALL SELECT 'count_gender_school_type', gender, school_type, count(*) FROM s GROUP BY 2, 3
UNION ALL SELECT 'count_gender_involvement', gender, lower(parental_involvement), count(*)
FROM f JOIN dim_resources USING (resource_id)
GROUP BY 2, 3
UNION ALL SELECT 'count_' || measure, amount::VARCHAR, NULL, count(*)
FROM f UNPIVOT INCLUDE NULLS (
    amount FOR measure IN (hours_studied, sleep_hours, attendance, previous_scores)
)
GROUP BY 1, 2
