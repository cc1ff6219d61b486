SELECT * EXCLUDE (absences, remark, answers)
FROM ${_forms}
QUALIFY count(DISTINCT course) OVER (PARTITION BY school, answers) = 1
