-- Staging, with whether each score is over three deviations from the mean, in whole numbers.
WITH whole AS (SELECT *, (exam_score * 100)::HUGEINT AS x FROM student_staging),
sums AS (SELECT count(x) AS n, sum(x) AS s, sum(x * x) AS q FROM whole)
SELECT whole.* EXCLUDE (x),
    coalesce((n * x - s) * (n * x - s) > 9 * (n * q - s * s), false) AS is_outlier
FROM whole, sums
