SELECT *,
    CASE WHEN thousandths < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN thousandths > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM ${_variables}
NATURAL JOIN (
    SELECT column_name, quantile_cont(thousandths, 0.25) AS q1,
        quantile_cont(thousandths, 0.5) AS q2, quantile_cont(thousandths, 0.75) AS q3
    FROM ${_variables}
    GROUP BY column_name
)
