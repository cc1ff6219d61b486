WITH scores AS (SELECT exam_score::DOUBLE AS score FROM ${complete_students}),
shape AS (
    SELECT count(*) AS n, stddev_samp(score) * n ^ (-0.2) AS h,
        min(score) - 3 * h AS lo, max(score) + 3 * h AS hi
    FROM scores
    HAVING min(score) < max(score)
), curve AS (
    SELECT point, x, sum(exp(-(((x - score) / h) ^ 2) / 2)) / (n * h * sqrt(2 * pi())) AS height
    FROM (
        SELECT i::INTEGER AS point, lo + (i - 1) * (hi - lo) / 199 AS x, n, h
        FROM shape, range(1, 201) points(i)
    ), scores
    GROUP BY point, x, n, h
)
SELECT point, x, if(height < 1e-12, 0, height) AS density FROM curve
