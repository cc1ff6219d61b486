-- The data lines of the student files, typed, each with its verdict.
WITH texts AS (
    SELECT * REPLACE ([CASE WHEN x NOT IN ('', 'NA', 'N/A', 'NULL') THEN x END FOR x IN f] AS f)
    FROM ${_student_fields}
), numbers AS (
    SELECT *,
        [CASE WHEN regexp_full_match(x, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN x END FOR x IN f] AS n
    FROM texts
), typed AS (
    SELECT line_id, file_name, f,
        TRY_CAST(n[1] AS DECIMAL(5, 2)) AS hours_studied,
        TRY_CAST(n[2] AS DECIMAL(5, 2)) AS attendance,
        f[3] AS parental_involvement, f[4] AS access_to_resources, f[5] AS extracurricular_activities,
        TRY_CAST(n[6] AS DECIMAL(5, 2)) AS sleep_hours,
        TRY_CAST(n[7] AS DECIMAL(5, 2)) AS previous_scores,
        f[8] AS motivation_level, f[9] AS internet_access,
        TRY_CAST(TRY_CAST(n[10] AS DECIMAL(18, 0)) AS INTEGER) AS tutoring_sessions,
        f[11] AS family_income, f[12] AS teacher_quality, f[13] AS school_type, f[14] AS peer_influence,
        TRY_CAST(n[15] AS DECIMAL(5, 2)) AS physical_activity_hw,
        f[16] AS learning_disabilities, f[17] AS parental_education_level,
        f[18] AS distance_from_home, f[19] AS gender,
        TRY_CAST(n[20] AS DECIMAL(5, 2)) AS exam_score,
        school
    FROM numbers
)
SELECT * EXCLUDE (f),
    CASE
        WHEN f IS NULL THEN 'bad_shape'
        WHEN list_count(list_select(f, [1, 2, 6, 7, 10, 15, 20])) > list_count([
            hours_studied, attendance, sleep_hours, previous_scores, tutoring_sessions,
            physical_activity_hw, exam_score
        ]) THEN 'bad_number'
        WHEN length(f[19]) > 10 OR list_max([
            length(x) FOR x IN list_select(f, [3, 4, 5, 8, 9, 11, 12, 13, 14, 16, 17, 18])
        ]) > 50 THEN 'too_long'
        ELSE 'accepted'
    END AS verdict
FROM typed
