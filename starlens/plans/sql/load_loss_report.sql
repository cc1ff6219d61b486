SELECT school,
    CASE
        WHEN is_outlier THEN 'outlier'
        WHEN exam_score IS NULL THEN 'no_score'
        WHEN teacher_quality || school_type || access_to_resources || parental_involvement
            || motivation_level IS NULL THEN 'no_dimension'
        WHEN coalesce(trim(lower(family_income), ' '), '') NOT IN ('low', 'moderate', 'high')
            THEN 'unmapped_income'
        WHEN coalesce(trim(lower(distance_from_home), ' '), '') NOT IN ('near', 'moderate', 'far')
            THEN 'unmapped_distance'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS students,
    count(*) / sum(count(*)) OVER (PARTITION BY school) AS share
FROM ${_judged}
GROUP BY school, outcome
