WITH names AS (SELECT unnest(['previous_scores', 'exam_score', 'hours_studied'])),
cells AS (FROM ${_numbers} WHERE column_name IN (FROM names))
SELECT x, y, r
FROM (FROM names a(x), names b(y))
LEFT JOIN (
    SELECT a.column_name AS x, b.column_name AS y, nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS r
    FROM cells a JOIN cells b USING (student_id)
    GROUP BY ALL
) USING (x, y)
