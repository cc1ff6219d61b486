-- No report shows the distance, so each added label can be spelt as one that has a default code.
WITH respelt AS (
    SELECT * REPLACE (
        if(trim(lower(family_income), ' ') = 'medium', 'moderate', family_income) AS family_income,
        if(trim(lower(distance_from_home), ' ') = 'very far', 'far', distance_from_home)
            AS distance_from_home
    )
    FROM student_staging
)
SELECT report, group_1, group_2, max(value) AS value, max(default_value) AS default_value
FROM (
    (WITH student_staging AS (FROM respelt) FROM ${_staged_reports})
    UNION ALL BY NAME SELECT * RENAME (value AS default_value) FROM ${_staged_reports}
)
GROUP BY ALL
