SELECT tutoring_sessions, (row_number() OVER (ORDER BY tutoring_sessions))::INTEGER AS position,
    count(*) AS students, avg(hours_studied) AS mean_hours
FROM ${complete_students}
GROUP BY tutoring_sessions
