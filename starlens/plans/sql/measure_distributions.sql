SELECT measure, value, count(*) AS students, (row_number() OVER upto)::INTEGER AS position,
    sum(count(*)) OVER upto / (SELECT count(*) FROM fact_exam) AS running_share
FROM fact_exam UNPIVOT INCLUDE NULLS (
    value FOR measure IN (hours_studied, sleep_hours, attendance, previous_scores)
)
GROUP BY measure, value
WINDOW upto AS (PARTITION BY measure ORDER BY value NULLS FIRST)
