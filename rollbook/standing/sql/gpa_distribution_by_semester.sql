WITH gpas AS (
    SELECT student_id, program_id, year, semester, avg(quality_point) AS gpa
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    JOIN programs USING (program_id)
    WHERE quality_point IS NOT NULL AND year IS NOT NULL AND semester IS NOT NULL
    GROUP BY ALL
)
SELECT
    program_id, year, semester,
    count(*) AS student_count,
    count(*) FILTER (gpa >= 4) AS n_a,
    count(*) FILTER (gpa >= 3.5 AND gpa < 4) AS n_b_plus,
    count(*) FILTER (gpa >= 3 AND gpa < 3.5) AS n_b,
    count(*) FILTER (gpa >= 2.5 AND gpa < 3) AS n_c_plus,
    count(*) FILTER (gpa >= 2 AND gpa < 2.5) AS n_c,
    count(*) FILTER (gpa >= 1.5 AND gpa < 2) AS n_d_plus,
    count(*) FILTER (gpa >= 1 AND gpa < 1.5) AS n_d,
    count(*) FILTER (gpa < 1) AS n_f
FROM gpas
GROUP BY ALL
