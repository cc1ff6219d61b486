SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS deviation, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum
FROM ${_numeric_names}
LEFT JOIN (SELECT column_name, value::DOUBLE AS x FROM ${_numbers}) USING (column_name)
GROUP BY column_name
