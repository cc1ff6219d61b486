WITH cells AS (
    FROM (
        SELECT *, true AS is_old FROM fact_exam UNION ALL BY NAME
        SELECT hours_studied, attendance, sleep_hours, previous_scores, exam_score, false AS is_old
        FROM student_staging
    ) UNPIVOT (x FOR measure IN (hours_studied, attendance, sleep_hours, previous_scores, exam_score))
), gaps AS (
    SELECT measure, x, is_old, abs(
        sum(is_old::INT) OVER upto / nullif(sum(is_old::INT) OVER whole, 0)
        - sum((NOT is_old)::INT) OVER upto / nullif(sum((NOT is_old)::INT) OVER whole, 0)
    ) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY measure), upto AS (PARTITION BY measure ORDER BY x)
)
SELECT measure, count(x) FILTER (is_old) AS old_count, count(x) FILTER (NOT is_old) AS new_count,
    avg(x) FILTER (is_old) AS old_mean, avg(x) FILTER (NOT is_old) AS new_mean, max(gap) AS max_gap
FROM unnest(['hours_studied', 'attendance', 'sleep_hours', 'previous_scores', 'exam_score']) m(measure)
LEFT JOIN gaps USING (measure)
GROUP BY measure
