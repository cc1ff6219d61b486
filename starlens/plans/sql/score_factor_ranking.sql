SELECT x AS factor, r, (row_number() OVER (ORDER BY round(r, 12) DESC NULLS LAST, x))::INTEGER AS position
FROM ${correlation_matrix}
WHERE y = 'exam_score'
