SELECT
    student_id, first_name, last_name,
    min(semester) AS initial_semester,
    min(end_date) AS initial_end_date,
    max(grade) FILTER (grade_id <> 9) AS initial_grade,
    max(semester) AS final_semester,
    max(end_date) AS final_end_date,
    if(final_end_date = DATE '2024-12-16', 'In Progress', min(grade) FILTER (grade_id <> 9))
        AS final_grade,
    course_title
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN courses USING (course_id)
JOIN students USING (student_id)
JOIN grades USING (grade_id)
GROUP BY student_id, first_name, last_name, course_title
HAVING count(*) > 1
