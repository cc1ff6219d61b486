WITH cells AS (
    SELECT line_id, column_name, position IN (1, 2, 6, 7, 10, 15, 20) AS is_numeric,
        if(is_numeric AND NOT is_number, NULL, cell) AS text,
        if(is_numeric, TRY_CAST(text AS DOUBLE), NULL) AS x
    FROM ${_untyped_cells}
), students AS (
    SELECT line_id, max(x) FILTER (column_name = 'exam_score') AS score,
        max(x) FILTER (column_name = 'previous_scores') AS previous, count(text) = 20 AS is_complete
    FROM cells
    GROUP BY line_id
), kept AS (FROM students WHERE is_complete),
variables AS (
    SELECT column_name, x, score FROM cells JOIN kept USING (line_id) WHERE is_numeric
    UNION ALL SELECT 'average_score', (previous + score) / 2, score FROM kept
    UNION ALL SELECT column_name, NULL, NULL FROM ${_numeric_names}
    UNION ALL SELECT 'average_score', NULL, NULL
)
SELECT 'raw' AS section, unnest(['rows', 'max_exam_score']) AS item,
    unnest([count(*), max(score)]) AS value
FROM students
UNION ALL SELECT 'missing', column_name, count(line_id) - count(text)
FROM ${_attribute_names} LEFT JOIN cells USING (column_name)
GROUP BY 2
UNION ALL SELECT 'summary',
    unnest(['rows', 'mean_previous_score', 'mean_exam_score', 'max_exam_score', 'min_exam_score']),
    unnest([count(*), avg(previous), avg(score), max(score), min(score)])
FROM kept
UNION ALL SELECT section, text, if(section = 'school_type', count(*), avg(score))
FROM cells JOIN kept USING (line_id) JOIN (VALUES
    ('mean_by_gender', 'gender'), ('mean_by_income', 'family_income'),
    ('mean_by_activities', 'extracurricular_activities'), ('school_type', 'school_type')
) sections(section, column_name) USING (column_name)
GROUP BY 1, 2
UNION ALL SELECT 'correlation', column_name, nullif(corr(x, score), 'nan'::DOUBLE) FROM variables GROUP BY 2
UNION ALL SELECT 'exam_band',
    CASE WHEN score NOT BETWEEN 0 AND 101 THEN 'Out of Range'
        WHEN score > 75 THEN 'High' WHEN score > 50 THEN 'Medium' ELSE 'Low' END,
    count(*)
FROM kept
GROUP BY 2
