WITH seats AS (
    SELECT student_id, course_id, enrollment_id, end_date, year, semester, grade_id, grade
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    JOIN courses USING (course_id)
    QUALIFY row_number() OVER (
        PARTITION BY student_id, offering_id
        ORDER BY recorded_at DESC NULLS LAST, enrollment_id DESC
    ) = 1
),
numbered AS (
    SELECT
        *,
        row_number() OVER (course ORDER BY end_date NULLS FIRST, enrollment_id) AS attempt,
        count(*) OVER course AS attempts
    FROM seats
    WINDOW course AS (PARTITION BY student_id, course_id)
)
SELECT
    student_id, course_id, attempts,
    a.year AS initial_year, a.semester AS initial_semester, a.grade AS initial_grade,
    z.year AS final_year, z.semester AS final_semester,
    if(z.grade_id = 9, 'In Progress', z.grade) AS final_grade
FROM numbered a
JOIN numbered z USING (student_id, course_id, attempts)
WHERE attempts > 1 AND a.attempt = 1 AND z.attempt = attempts
