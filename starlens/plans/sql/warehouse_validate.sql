WITH dimensions AS (
    SELECT unnest([
        'dim_student', 'dim_tutoring', 'dim_teacher', 'dim_school', 'dim_resources', 'dim_motivation'
    ]) AS name
), counts AS (
    SELECT 'duplicate_members' AS check_name, name AS table_name, count(dimension) AS row_count
    FROM dimensions LEFT JOIN ${dimension_duplicates} ON dimension = name GROUP BY name
    UNION ALL SELECT 'orphan_keys', name, count(dimension)
    FROM dimensions LEFT JOIN ${fact_orphan_keys} ON dimension = name GROUP BY name
    UNION ALL SELECT 'table_rows', name, count(dimension)
    FROM dimensions LEFT JOIN ${_stored_members} ON dimension = name GROUP BY name
    UNION ALL SELECT 'invalid_values', 'fact_exam', count(*) FROM ${fact_rule_violations}
    UNION ALL SELECT 'table_rows', 'fact_exam', count(*) FROM fact_exam
)
SELECT *, (check_name = 'table_rows') = (row_count > 0) AS passed FROM counts
