SELECT row_id_x, row_id_y, school, grade_x, grade_y FROM ${course_pairs}
