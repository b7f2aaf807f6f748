SELECT term_id, student_id, avg(quality_point) AS gpa, year, semester, first_name, last_name
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN courses USING (course_id)
JOIN students USING (student_id)
JOIN programs USING (program_id)
JOIN departments USING (department_id)
JOIN grades USING (grade_id)
WHERE department_name IN ('Society & Culture', 'Computing & Mathematics') AND grade_id <> 9
GROUP BY ALL
HAVING gpa >= 0 AND gpa < 2
ORDER BY last_name NULLS FIRST, first_name NULLS FIRST, student_id, term_id
