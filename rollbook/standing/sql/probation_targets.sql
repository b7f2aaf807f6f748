WITH seats AS (
    SELECT student_id, grade_id, quality_point, end_date
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    QUALIFY row_number() OVER (
        PARTITION BY student_id, offering_id
        ORDER BY recorded_at DESC NULLS LAST, enrollment_id DESC
    ) = 1
)
SELECT
    student_id,
    avg(quality_point) AS gpa,
    count(quality_point) AS graded_seats,
    count(*) FILTER (grade_id = 9 AND end_date = DATE '2024-12-16') AS open_seats,
    2 + sum(2 - quality_point) / open_seats AS target_points,
    target_points <= 4 AS attainable
FROM seats
GROUP BY student_id
HAVING gpa < 2 AND open_seats > 0
