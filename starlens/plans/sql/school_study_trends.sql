SELECT school, factor, n,
    if(abs(COLUMNS('^(slope|intercept|r)$')) < 1e-9, 0, COLUMNS('^(slope|intercept|r)$'))
FROM (
    SELECT school, column_name AS factor, count(value + score) AS n,
        nullif(regr_slope(score, value), 'nan'::DOUBLE) AS slope,
        nullif(regr_intercept(score, value), 'nan'::DOUBLE) AS intercept,
        nullif(corr(score, value), 'nan'::DOUBLE) AS r
    FROM ${_numbers}
    WHERE column_name IN ('hours_studied', 'sleep_hours', 'previous_scores')
    GROUP BY ALL
)
