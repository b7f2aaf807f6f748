SELECT
    offering_id, course_id, term_id, course_title, department_id,
    count(DISTINCT student_id) AS student_count,
    10 - count(DISTINCT student_id) AS shortfall
FROM offerings
LEFT JOIN courses USING (course_id)
LEFT JOIN subjects USING (subject_id)
LEFT JOIN enrollments USING (offering_id)
GROUP BY ALL
HAVING student_count < 10
