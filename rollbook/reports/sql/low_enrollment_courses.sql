SELECT DISTINCT course_title, count(*) AS student_count, year, semester, start_date, end_date
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN courses USING (course_id)
JOIN subjects USING (subject_id)
JOIN departments USING (department_id)
JOIN students USING (student_id)
JOIN programs USING (program_id)
JOIN grades USING (grade_id)
WHERE program IN ('Applied Computing', 'Data & Information Systems')
  AND department_name = 'Computing & Mathematics'
GROUP BY course_id, course_title, year, semester, start_date, end_date
HAVING student_count < 10
