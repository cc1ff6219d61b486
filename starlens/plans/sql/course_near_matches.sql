-- Compares all pairs of a school that agree on at least one half of their answers.
WITH forms AS (
    SELECT course, row_id, school, answers, unnest([1, 7]) AS start
    FROM ${_forms} SEMI JOIN ${course_unmatched} USING (course, row_id)
), pairs AS (
    SELECT x.row_id AS row_id_x, y.row_id AS row_id_y, x.school, x.answers AS a, y.answers AS b,
        [i FOR i IN range(1, 13) IF x.answers[i] IS DISTINCT FROM y.answers[i]] AS differences
    FROM forms x
    JOIN forms y ON x.school IS NOT DISTINCT FROM y.school AND x.start = y.start
        AND x.answers[x.start:x.start + 5] IS NOT DISTINCT FROM y.answers[y.start:y.start + 5]
    WHERE x.course = 'course_math' AND y.course = 'course_language'
)
SELECT row_id_x, row_id_y, school,
    [
        'sex', 'age', 'address', 'famsize', 'pstatus', 'medu', 'fedu', 'mjob', 'fjob', 'reason',
        'nursery', 'internet'
    ][differences[1]] AS attribute,
    a[differences[1]] AS value_x, b[differences[1]] AS value_y
FROM pairs
WHERE len(differences) = 1
