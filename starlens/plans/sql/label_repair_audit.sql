SELECT column_name, label AS raw_value,
    CASE
        WHEN column_name = 'gender' AND lower(label) = 'femlae' THEN 'female'
        WHEN column_name = 'gender' AND lower(label) = 'mlae' THEN 'male'
        ELSE trim(lower(label), ' ')
    END AS clean_value,
    count(*) AS students, count(DISTINCT school) AS schools, clean_value <> label AS changed
FROM ${_labels}
WHERE column_name NOT IN (
    'family_income', 'learning_disabilities', 'parental_education_level', 'distance_from_home'
)
GROUP BY column_name, label
