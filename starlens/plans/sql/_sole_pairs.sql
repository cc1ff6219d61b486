SELECT * FROM ${course_pairs}
QUALIFY count(*) OVER (PARTITION BY row_id_x) = 1 AND count(*) OVER (PARTITION BY row_id_y) = 1
