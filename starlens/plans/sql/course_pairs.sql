SELECT x.row_id AS row_id_x, y.row_id AS row_id_y,
    x.* EXCLUDE (course, row_id, answers, absences, grade, remark),
    x.absences AS absences_x, x.grade AS grade_x, x.remark AS remark_x,
    y.absences AS absences_y, y.grade AS grade_y, y.remark AS remark_y
FROM ${_forms} x
JOIN ${_forms} y ON x.school IS NOT DISTINCT FROM y.school AND x.answers IS NOT DISTINCT FROM y.answers
WHERE x.course = 'course_math' AND y.course = 'course_language'
