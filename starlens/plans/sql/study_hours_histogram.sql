SELECT bin, lower_edge, upper_edge, count(student_id) AS students
FROM (
    SELECT i::INTEGER AS bin, edges[i] AS lower_edge, edges[i + 1] AS upper_edge
    FROM range(1, 10) bins(i), (SELECT [0, 6, 11, 16, 21, 26, 31, 36, 41, 46] AS edges)
)
LEFT JOIN ${complete_students}
    ON hours_studied >= lower_edge AND (hours_studied < upper_edge OR bin = 9 AND hours_studied = 46)
GROUP BY ALL
