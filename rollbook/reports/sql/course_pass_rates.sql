SELECT DISTINCT
    course_title, subject_name, year, semester, start_date, end_date,
    count(*) FILTER (quality_point >= 2) AS pass_count,
    count(*) FILTER (quality_point < 2) AS fail_count,
    100 * pass_count / count(*) AS pass_percent,
    100 * fail_count / count(*) AS fail_percent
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
  AND department_name = 'Computing & Mathematics' AND grade_id <> 9
GROUP BY course_id, course_title, subject_name, year, semester, start_date, end_date
