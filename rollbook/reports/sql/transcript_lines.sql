SELECT DISTINCT
    student_id, first_name, middle_name, last_name, semester, year, program, subject, course_number,
    student_level, course_title, grade, quality_point, start_date, end_date,
    instructor_first_name, instructor_last_name, credits
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN employees USING (employee_id)
JOIN courses USING (course_id)
JOIN subjects USING (subject_id)
JOIN students USING (student_id)
JOIN programs USING (program_id)
JOIN grades USING (grade_id)
WHERE student_level IS NOT NULL
