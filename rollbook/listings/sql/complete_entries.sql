SELECT
    enrollment_id, last_name, program,
    home.department_code AS home_department_code,
    teaching.department_code AS teaching_department_code,
    subject, course_number, instructor_last_name, year, semester, grade
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN grades USING (grade_id)
JOIN employees USING (employee_id)
JOIN courses USING (course_id)
JOIN subjects USING (subject_id)
JOIN students USING (student_id)
JOIN programs USING (program_id)
JOIN departments teaching ON teaching.department_id = subjects.department_id
JOIN departments home ON home.department_id = programs.department_id
