-- The data lines of the student files. f holds a line's 20 fields, or null if it is misshapen.
SELECT *,
    CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){19}') THEN [
        CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END
        FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS f
FROM import_lines
WHERE feed = 'students' AND line_no <> 1
