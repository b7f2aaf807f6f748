SELECT * FROM offerings WHERE employee_id IS NOT NULL
