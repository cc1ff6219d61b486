SELECT student_id, hours_studied, attendance, sleep_hours, previous_scores, exam_score,
    tutoring_id, teacher_id, school_id, resource_id, motivation_id
FROM ${_staged_facts}
WHERE list_count([tutoring_id, teacher_id, school_id, resource_id, motivation_id]) = 5
