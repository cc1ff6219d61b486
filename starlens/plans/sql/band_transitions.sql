SELECT *, students / sum(students) OVER (PARTITION BY school_type, previous_band) AS share
FROM (
    SELECT trim(lower(school_type), ' ') AS school_type, score_category AS previous_band,
        exam_score_category AS exam_band, count(*) AS students
    FROM ${_featured}
    GROUP BY 1, 2, 3
)
