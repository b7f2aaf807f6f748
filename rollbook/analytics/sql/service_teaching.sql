SELECT
    teaching.department_id AS teaching_department_id,
    home.department_id AS home_department_id,
    teaching.department_name AS teaching_department,
    home.department_name AS home_department,
    count(*) AS enrollment_rows,
    count(DISTINCT student_id) AS student_count,
    CAST(sum(credits) AS BIGINT) AS credit_hours,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY teaching.department_id)
        AS percent_of_teaching,
    100 * count(*) / sum(count(*)) OVER () AS percent_of_all
FROM enrollments
JOIN offerings USING (offering_id)
JOIN courses USING (course_id)
JOIN subjects USING (subject_id)
JOIN students USING (student_id)
JOIN programs USING (program_id)
JOIN departments teaching ON teaching.department_id = subjects.department_id
JOIN departments home ON home.department_id = programs.department_id
GROUP BY 1, 2, 3, 4
