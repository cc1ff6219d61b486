SELECT column_name,
    least(min(thousandths) FILTER (side IS NULL), f.q1) / 1000 AS lower_whisker,
    f.q1 / 1000 AS q1, q2 / 1000 AS median, f.q3 / 1000 AS q3,
    greatest(max(thousandths) FILTER (side IS NULL), f.q3) / 1000 AS upper_whisker,
    count(side) AS outliers
FROM ${_fenced} f
GROUP BY column_name, f.q1, q2, f.q3
