WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text, field || '(' || separator || field || ')*') THEN [
            CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line_text || separator, field || separator, 1)
        ] END AS f
    FROM import_lines JOIN (
        SELECT *, '("(?:[^"]|"")*"|[^"' || separator || ']*)' AS field
        FROM (
            VALUES ('students', ',', 'Exam_Score'), ('course_math', ';', 'grade'),
                ('course_language', ';', 'grade')
        ) feeds(feed, separator, target)
    ) USING (feed)
), headers AS (
    SELECT feed, file_name, any_value(f) AS header FROM lines WHERE line_no = 1 GROUP BY ALL
    HAVING count(*) = 1 AND len(header) = list_unique(header)
), names AS (
    SELECT DISTINCT feed, unnest(header) AS column_name FROM headers
), cells AS (
    SELECT feed, line_id, column_name, column_name = target AS is_target,
        f[list_position(header, column_name)] AS written,
        CASE WHEN written NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '?'
        ) THEN written END AS cell
    FROM lines JOIN headers USING (feed, file_name) JOIN names USING (feed)
    WHERE line_no <> 1 AND f <> header AND len(f) = len(header)
), kinds AS (
    SELECT feed, column_name, count(line_id) - count(cell) AS missing,
        bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *')) IS NOT FALSE AS is_numeric
    FROM names LEFT JOIN cells USING (feed, column_name) GROUP BY ALL
), complete AS (
    SELECT *, if(is_numeric, try_cast(cell AS DOUBLE), NULL) AS number
    FROM cells JOIN kinds USING (feed, column_name)
    QUALIFY bool_and(cell IS NOT NULL) OVER (PARTITION BY line_id)
), findings AS (
    SELECT feed, 'missing' AS section, column_name, NULL::VARCHAR AS item, missing::DOUBLE AS value
    FROM kinds
    UNION ALL SELECT feed, 'rows', NULL, NULL, count(DISTINCT line_id)
    FROM (SELECT unnest(['students', 'course_math', 'course_language']) AS feed)
    LEFT JOIN complete USING (feed) GROUP BY feed
    UNION ALL SELECT feed, 'mean', column_name, NULL, avg(number)
    FROM kinds LEFT JOIN complete USING (feed, column_name) WHERE kinds.is_numeric
    GROUP BY feed, column_name
    UNION ALL SELECT x.feed, 'correlation', x.column_name, y.column_name, r
    FROM kinds x JOIN kinds y ON x.feed = y.feed AND x.is_numeric AND y.is_numeric
    LEFT JOIN (
        SELECT feed, a.column_name AS a, b.column_name AS b,
            nullif(corr(a.number, b.number), 'NaN'::DOUBLE) AS r
        FROM complete a JOIN complete b USING (feed, line_id)
        WHERE a.is_numeric AND b.is_numeric GROUP BY ALL
    ) pairs ON (pairs.feed, a, b) = (x.feed, x.column_name, y.column_name)
    UNION ALL SELECT l.feed, 'target_mean', l.column_name, l.cell, avg(t.number)
    FROM complete l LEFT JOIN complete t ON l.line_id = t.line_id AND t.is_target
    WHERE NOT l.is_numeric GROUP BY l.feed, l.column_name, l.cell
)
SELECT * REPLACE (if(abs(value) < 1e-9, 0, value) AS value) FROM findings
