SELECT * FROM student_changes
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC, change_id DESC) = 1
