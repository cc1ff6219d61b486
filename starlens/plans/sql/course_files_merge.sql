WITH forms AS (
    SELECT feed, (
        school, sex, age, address, famsize, pstatus, medu, fedu, mjob, fjob, reason, nursery, internet
    ) AS answers
    FROM ${course_files_read}
)
SELECT count(*) FILTER (feed = 'course_math') AS math_rows,
    count(*) FILTER (feed = 'course_language') AS language_rows,
    (
        SELECT count(*) FROM import_lines
        WHERE feed IN ('course_math', 'course_language') AND line_no <> 1
    ) - count(*) AS rejected_lines,
    (
        SELECT count(*) FROM forms x JOIN forms y ON x.answers IS NOT DISTINCT FROM y.answers
        WHERE x.feed = 'course_math' AND y.feed = 'course_language'
    ) AS pairs
FROM forms
