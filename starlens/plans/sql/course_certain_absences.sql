WITH forms AS (
    SELECT course, row_id, school, [
        sex, age::VARCHAR, address, famsize, pstatus, medu::VARCHAR, fedu::VARCHAR, mjob, fjob,
        reason, nursery, internet
    ] AS answers
    FROM (
        SELECT 'course_math' AS course, * FROM course_math
        UNION ALL SELECT 'course_language', * FROM course_language
    )
), compared AS (
    SELECT f.course, f.row_id, [f.answers[i] = g.answers[i] FOR i IN range(1, 13)] AS agree
    FROM forms f JOIN forms g ON f.school = g.school AND f.course <> g.course
    WHERE list_count(g.answers) > 0
), possible AS (
    SELECT course, row_id, bool_or(list_count(agree) = 12) AS certain
    FROM compared WHERE NOT list_contains(agree, false) GROUP BY ALL
)
SELECT course, row_id, school,
    CASE WHEN school IS NULL OR list_count(answers) = 0 THEN NULL
        WHEN certain IS NULL THEN true WHEN certain THEN false END AS absent
FROM forms LEFT JOIN possible USING (course, row_id)
