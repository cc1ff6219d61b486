SELECT pattern, missing_columns, count(*) AS students, count(*) / sum(count(*)) OVER () AS share,
    avg(score) AS mean_score
FROM (
    SELECT score, (count(*) - count(cell))::INTEGER AS missing_columns,
        coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (cell IS NULL), '') AS pattern
    FROM ${_cells}
    GROUP BY student_id, score
)
GROUP BY pattern, missing_columns
