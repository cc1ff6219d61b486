WITH scores AS (SELECT exam_score FROM ${complete_students}),
extent AS (
    SELECT if(min(exam_score) = max(exam_score), 0.5, 0) AS padding, min(exam_score) - padding AS lo,
        (max(exam_score) + padding - lo) * 0.01 AS width, count(*) AS n
    FROM scores
    HAVING n > 0
), bins AS (
    SELECT i::INTEGER AS bin, lo + (bin - 1) * width AS low, lo + bin * width AS high, n, width
    FROM extent, range(1, 101) numbers(i)
)
SELECT bin, low::DOUBLE AS lower_edge, high::DOUBLE AS upper_edge, count(exam_score) AS students,
    count(exam_score) / (n * width) AS density
FROM bins LEFT JOIN scores ON exam_score >= low AND (exam_score < high OR bin = 100)
GROUP BY bin, low, high, n, width
