WITH changes AS (SELECT DISTINCT *, change_type = 'delete' AS is_delete FROM student_changes),
complete AS (SELECT change_id FROM changes WHERE COLUMNS(* EXCLUDE (school)) IS NOT NULL)
SELECT changed_at::DATE AS day, count(*) AS changes, count(*) FILTER (is_delete) AS deletes,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late,
    count(*) FILTER (NOT is_delete AND change_id NOT IN (FROM complete)) AS incomplete,
    count(*) FILTER (
        NOT is_delete AND least(hours_studied, attendance, sleep_hours, previous_scores, exam_score) < 0
    ) AS negative,
    count(*) FILTER (NOT is_delete AND trim(lower(gender), ' ') NOT IN ('male', 'female'))
        AS unlisted_gender
FROM changes
GROUP BY day
