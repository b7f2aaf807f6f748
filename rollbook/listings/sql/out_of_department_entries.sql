SELECT
    enrollment_id, student_id, offering_id,
    home.department_name AS home_department,
    teaching.department_name AS teaching_department
FROM enrollments
JOIN offerings USING (offering_id)
JOIN courses USING (course_id)
JOIN subjects USING (subject_id)
JOIN students USING (student_id)
JOIN programs USING (program_id)
JOIN departments teaching ON teaching.department_id = subjects.department_id
JOIN departments home ON home.department_id = programs.department_id
WHERE home.department_id <> teaching.department_id
