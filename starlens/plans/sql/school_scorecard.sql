SELECT school, count(*) AS students, count(exam_score) AS scored, avg(exam_score) AS mean_score,
    var_pop(exam_score) AS score_variance, quantile_disc(exam_score, 0.5) AS median_score,
    avg((exam_score BETWEEN 0 AND 50)::INTEGER) AS low_share,
    avg((exam_score > 75 AND exam_score <= 101)::INTEGER) AS high_share
FROM ${_judged}
WHERE NOT is_outlier
GROUP BY school
