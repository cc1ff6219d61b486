SELECT * EXCLUDE (is_known, found) REPLACE (if(is_known, student_dim_id, found) AS student_dim_id),
    CASE WHEN is_known THEN 'kept' WHEN found IS NULL THEN 'unmatched' ELSE 'filled' END AS status
FROM (
    SELECT *,
        EXISTS (FROM dim_student d WHERE d.student_dim_id = f.student_dim_id) AS is_known,
        (
            SELECT min(d.student_dim_id) FROM dim_student d
            WHERE lower(d.gender) = lower(f.gender) AND d.family_income = f.family_income
                AND lower(d.peer_influence) = lower(f.peer_influence)
                AND lower(d.learning_disabilities) = lower(f.learning_disabilities)
                AND d.distance_from_home = f.distance_from_home
        ) AS found
    FROM fact_exam f
)
