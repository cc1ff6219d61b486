SELECT student_id, column_name, thousandths / 1000 AS value, side FROM ${_fenced} WHERE side IS NOT NULL
