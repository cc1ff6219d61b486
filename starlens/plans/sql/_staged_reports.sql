-- The reports on a warehouse built from student_staging. Each member's value stands in for its key.
WITH dim_school AS (SELECT DISTINCT school_type AS school_id, school_type FROM ${staging_clean}),
wide AS ${warehouse_rebuild},
dim_resources AS (SELECT DISTINCT parental_involvement AS resource_id, parental_involvement FROM wide),
fact_exam AS (SELECT * RENAME (school_type AS school_id, parental_involvement AS resource_id) FROM wide)
SELECT * FROM ${warehouse_reports}
