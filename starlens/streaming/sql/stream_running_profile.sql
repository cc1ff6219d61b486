SELECT column_name, count(value) AS n, count(student_id) - count(value) AS nulls, avg(value) AS mean,
    stddev_samp(value) AS deviation, min(value)::DOUBLE AS minimum, max(value)::DOUBLE AS maximum,
    nullif(corr(value, score), 'nan'::DOUBLE) AS r
FROM ${_numeric_names} LEFT JOIN ${_numbers} USING (column_name)
GROUP BY column_name
