WITH gpas AS (
    SELECT student_id, program_id, student_level, avg(quality_point) AS gpa
    FROM enrollments
    JOIN grades USING (grade_id)
    JOIN students USING (student_id)
    GROUP BY ALL
)
SELECT
    student_id, gpa,
    gpa - (SELECT avg(quality_point) FROM enrollments JOIN grades USING (grade_id)) AS margin
FROM gpas
WHERE margin > 0
