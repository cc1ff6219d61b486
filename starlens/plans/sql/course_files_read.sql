WITH split AS (
    SELECT line_id, feed, [
        nullif(
            CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END,
            'NA'
        )
        FOR x IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";]*);', 1)
    ] AS f
    FROM import_lines
    WHERE feed IN ('course_math', 'course_language') AND line_no <> 1
        AND regexp_full_match(line_text, '("([^"]|"")*"|[^";]*)(;("([^"]|"")*"|[^";]*)){15}')
)
SELECT line_id, feed, f[1] AS school, f[2] AS sex, TRY_CAST(f[3] AS INTEGER) AS age,
    f[4] AS address, f[5] AS famsize, f[6] AS pstatus,
    TRY_CAST(f[7] AS INTEGER) AS medu, TRY_CAST(f[8] AS INTEGER) AS fedu,
    f[9] AS mjob, f[10] AS fjob, f[11] AS reason, f[12] AS nursery, f[13] AS internet,
    TRY_CAST(f[14] AS INTEGER) AS absences, TRY_CAST(f[15] AS INTEGER) AS grade, f[16] AS remark
FROM split
WHERE list_bool_and([
    coalesce(x, '') = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)
    FOR x IN list_select(f, [3, 7, 8, 14, 15])
])
