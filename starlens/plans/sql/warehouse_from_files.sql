WITH student_staging AS (SELECT * EXCLUDE (line_id) FROM ${staging_import})
SELECT * FROM ${_staged_reports}
