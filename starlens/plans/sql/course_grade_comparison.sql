SELECT * REPLACE (if(abs(r) < 1e-9, 0, r) AS r)
FROM (
    SELECT school, count(*) AS pupils, count(*) FILTER (grade_x > grade_y) AS better_in_math,
        avg(grade_x) AS mean_math, avg(grade_y) AS mean_language,
        nullif(corr(grade_x, grade_y), 'nan'::DOUBLE) AS r
    FROM ${_sole_pairs}
    WHERE grade_x IS NOT NULL AND grade_y IS NOT NULL
    GROUP BY school
)
