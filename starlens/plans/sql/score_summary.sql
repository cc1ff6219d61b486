SELECT
    unnest(['rows', 'mean_previous_score', 'mean_exam_score', 'max_exam_score', 'min_exam_score'])
        AS item,
    unnest([count(*), avg(previous_scores), avg(exam_score), max(exam_score), min(exam_score)])
        AS value
FROM ${complete_students}
