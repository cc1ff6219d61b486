WITH names AS (SELECT column_name FROM ${_numeric_names} UNION ALL SELECT 'average_score'),
cells AS ${_variables},
found AS (
    SELECT a.column_name AS x, b.column_name AS y,
        nullif(corr(a.thousandths, b.thousandths), 'nan'::DOUBLE) AS r
    FROM cells a JOIN cells b USING (student_id)
    GROUP BY ALL
)
SELECT x, y, r, round(r::DECIMAL(13, 12), 2)::DECIMAL(3, 2) AS r_rounded
FROM (FROM names a(x), names b(y)) LEFT JOIN found USING (x, y)
