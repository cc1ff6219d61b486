-- The forms of both courses. answers lists the 12 match attributes other than school, as text.
SELECT *, [
    sex, age::VARCHAR, address, famsize, pstatus, medu::VARCHAR, fedu::VARCHAR, mjob, fjob, reason,
    nursery, internet
] AS answers
FROM (
    SELECT 'course_math' AS course, * FROM course_math
    UNION ALL SELECT 'course_language', * FROM course_language
)
