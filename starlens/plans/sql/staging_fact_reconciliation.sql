SELECT student_id, fact_rows,
    CASE
        WHEN NOT staged THEN 'fact_only'
        WHEN fact_rows = 0 THEN 'staging_only'
        WHEN names = '' THEN 'unchanged'
        ELSE 'changed'
    END AS status,
    if(status = 'changed', names, NULL) AS differing
FROM (
    SELECT student_id, count(f.student_id) AS fact_rows, count(s.student_id) > 0 AS staged,
        concat_ws(',',
            max(if(f.hours_studied IS DISTINCT FROM s.hours_studied, 'hours_studied', NULL)),
            max(if(f.attendance IS DISTINCT FROM s.attendance, 'attendance', NULL)),
            max(if(f.sleep_hours IS DISTINCT FROM s.sleep_hours, 'sleep_hours', NULL)),
            max(if(f.previous_scores IS DISTINCT FROM s.previous_scores, 'previous_scores', NULL)),
            max(if(f.exam_score IS DISTINCT FROM s.exam_score, 'exam_score', NULL))
        ) AS names
    FROM student_staging s FULL JOIN fact_exam f USING (student_id)
    WHERE student_id IS NOT NULL
    GROUP BY ALL
)
