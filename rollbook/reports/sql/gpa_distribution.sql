WITH term_gpas AS (
    SELECT student_id, term_id, year, semester, avg(quality_point) AS gpa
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
      AND year = 2021 AND semester = 'Spring'
    GROUP BY ALL
)
SELECT
    year, semester,
    count(*) FILTER (gpa >= 4) AS n_a,
    count(*) FILTER (gpa BETWEEN 3.5 AND 3.99) AS n_b_plus,
    count(*) FILTER (gpa BETWEEN 3 AND 3.49) AS n_b,
    count(*) FILTER (gpa BETWEEN 2.5 AND 2.99) AS n_c_plus,
    count(*) FILTER (gpa BETWEEN 2 AND 2.49) AS n_c,
    count(*) FILTER (gpa BETWEEN 1.5 AND 1.99) AS n_d_plus,
    count(*) FILTER (gpa BETWEEN 1 AND 1.49) AS n_d,
    count(*) FILTER (gpa BETWEEN 0 AND 0.99) AS n_f
FROM term_gpas
GROUP BY year, semester
