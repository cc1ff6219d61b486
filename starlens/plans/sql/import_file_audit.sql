WITH files AS (
    SELECT l.file_name, min(l.line_id) AS first_line,
        count(verdict) AS data_lines,
        count(*) FILTER (verdict = 'accepted') AS accepted,
        count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
        count(*) FILTER (verdict = 'bad_number') AS bad_number,
        count(*) FILTER (verdict = 'too_long') AS too_long,
        list(line_text ORDER BY l.line_id) FILTER (line_no <> 1) AS content
    FROM import_lines l LEFT JOIN ${_student_lines} USING (line_id)
    WHERE feed = 'students'
    GROUP BY l.file_name
)
SELECT * EXCLUDE (first_line, content),
    CASE WHEN data_lines > 0
        THEN nullif(first(file_name) OVER (PARTITION BY content ORDER BY first_line), file_name)
    END AS copy_of
FROM files
