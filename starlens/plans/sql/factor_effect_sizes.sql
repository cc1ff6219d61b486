WITH cells AS (
    SELECT column_name AS factor, trim(lower(label), ' ') AS level, (exam_score * 100)::INTEGER AS x
    FROM (
        SELECT column_name, label, exam_score FROM ${_labels}
        UNION ALL SELECT 'school', school, exam_score FROM student_staging
    )
    WHERE label IS NOT NULL AND exam_score IS NOT NULL
), centred AS (
    SELECT *, avg(x) OVER (PARTITION BY factor) AS grand, avg(x) OVER (PARTITION BY factor, level) AS own
    FROM cells
), factors AS (
    SELECT column_name AS factor FROM ${_attribute_names} ANTI JOIN ${_numeric_names} USING (position)
    UNION ALL SELECT 'school'
)
SELECT factor, count(x) AS n, count(DISTINCT level) AS levels,
    sum((own - grand) ^ 2) / nullif(sum((x - grand) ^ 2), 0) AS explained_share,
    (row_number() OVER (ORDER BY round(explained_share, 12) DESC NULLS LAST, factor))::INTEGER AS position
FROM factors LEFT JOIN centred USING (factor)
GROUP BY factor
