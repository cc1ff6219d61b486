SELECT student_id,
    income_code, coalesce(income_code, round(avg(income_code) OVER ()))::INTEGER AS income_filled,
    distance_code, coalesce(distance_code, round(avg(distance_code) OVER ()))::INTEGER AS distance_filled
FROM (
    SELECT student_id,
        CASE trim(lower(family_income), ' ')
            WHEN 'low' THEN 20000 WHEN 'moderate' THEN 50000 WHEN 'high' THEN 100000 END AS income_code,
        CASE trim(lower(distance_from_home), ' ')
            WHEN 'near' THEN 5 WHEN 'moderate' THEN 10 WHEN 'far' THEN 20 END AS distance_code
    FROM student_staging
)
