WITH names AS (SELECT column_name FROM ${_attribute_names} ANTI JOIN ${_numeric_names} USING (position)),
levels AS (SELECT student_id, column_name, trim(lower(label), ' ') AS level FROM ${_labels}),
cells AS (
    SELECT x.column_name AS column_a, y.column_name AS column_b, x.level AS a, y.level AS b,
        count(*) AS observed
    FROM levels x JOIN levels y ON x.student_id = y.student_id AND x.column_name < y.column_name
    GROUP BY ALL
), tables AS (
    SELECT column_a, column_b, n, count(DISTINCT a) AS levels_a, count(DISTINCT b) AS levels_b,
        sum((coalesce(observed, 0) - across * down / n) ^ 2 / (across * down / n)) AS statistic
    FROM (SELECT column_a, column_b, sum(observed)::BIGINT AS n FROM cells GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, a, sum(observed) AS across FROM cells GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, b, sum(observed) AS down FROM cells GROUP BY ALL)
    NATURAL LEFT JOIN cells
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(t.n, 0) AS n,
    coalesce(t.levels_a, 0) AS levels_a, coalesce(t.levels_b, 0) AS levels_b,
    if(least(t.levels_a, t.levels_b) > 1, statistic, NULL) AS chi_square,
    sqrt(chi_square / (t.n * (least(t.levels_a, t.levels_b) - 1))) AS cramers_v
FROM (FROM names x(column_a) JOIN names y(column_b) ON column_a < column_b)
LEFT JOIN tables t USING (column_a, column_b)
