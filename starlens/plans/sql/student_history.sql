WITH states AS (
    SELECT * EXCLUDE (change_type, received_at) RENAME (changed_at AS valid_from),
        change_type <> 'delete' AS present
    FROM student_changes
    QUALIFY row_number() OVER (PARTITION BY student_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL BY NAME SELECT *, true AS present FROM student_staging
), packed AS (
    SELECT student_id, valid_from, change_id, CASE WHEN present
        THEN struct_pack(*COLUMNS(* EXCLUDE (student_id, valid_from, change_id, present))) END AS state
    FROM states
), changed AS (
    FROM packed
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY student_id ORDER BY valid_from NULLS FIRST)
)
SELECT student_id, (count(state) OVER w)::INTEGER AS version, valid_from,
    lead(valid_from) OVER w AS valid_to, change_id, state.*
FROM changed
WINDOW w AS (PARTITION BY student_id ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
