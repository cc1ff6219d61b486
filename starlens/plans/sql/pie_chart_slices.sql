SELECT chart, label, count(*) AS students,
    (round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY chart)) / 10)::DECIMAL(4, 1) AS percent,
    (row_number() OVER (PARTITION BY chart ORDER BY count(*) DESC, label))::INTEGER AS position
FROM ${exploration_dataset} UNPIVOT (label FOR chart IN (
    score_category AS previous_scores, exam_score_category AS exam_score, school_type
))
GROUP BY chart, label
