WITH gpas AS (
    SELECT student_id, program_id, student_level, avg(quality_point) AS gpa
    FROM enrollments
    JOIN grades USING (grade_id)
    JOIN students USING (student_id)
    GROUP BY ALL
)
SELECT
    student_level,
    count(*) FILTER (gpa >= 4) AS n_a,
    count(*) FILTER (gpa BETWEEN 3.5 AND 3.99) AS n_b_plus,
    count(*) FILTER (gpa BETWEEN 3 AND 3.49) AS n_b,
    count(*) FILTER (gpa BETWEEN 2.5 AND 2.99) AS n_c_plus,
    count(*) FILTER (gpa BETWEEN 2 AND 2.49) AS n_c,
    count(*) FILTER (gpa BETWEEN 1.5 AND 1.99) AS n_d_plus,
    count(*) FILTER (gpa BETWEEN 1 AND 1.49) AS n_d,
    count(*) FILTER (gpa BETWEEN 0 AND 0.99) AS n_f
FROM gpas
GROUP BY student_level
