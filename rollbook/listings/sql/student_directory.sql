SELECT student_id, last_name AS family_name, first_name AS given_name, student_level AS level
FROM students
