SELECT DISTINCT employee_id, course_id FROM offerings WHERE employee_id IS NOT NULL
