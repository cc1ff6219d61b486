SELECT school,
    count(*) FILTER (kind = 'course_math') AS math_rows,
    count(*) FILTER (kind = 'course_language') AS language_rows,
    count(*) FILTER (kind = 'pair') AS pairs,
    count(DISTINCT row_id_x) AS matched_math,
    count(DISTINCT row_id_y) AS matched_language,
    count(*) FILTER (kind = 'sole') AS one_to_one
FROM (
    SELECT school, course AS kind FROM ${_forms}
    UNION ALL BY NAME SELECT school, 'pair' AS kind, row_id_x, row_id_y FROM ${course_pairs}
    UNION ALL BY NAME SELECT school, 'sole' AS kind FROM ${_sole_pairs}
)
GROUP BY school
