WITH clean AS ${staging_clean}
SELECT * EXCLUDE (student_dim_id) FROM (WITH student_staging AS (FROM clean) FROM ${_staged_facts})
