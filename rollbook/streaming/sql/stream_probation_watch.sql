WITH current_entries AS (
    SELECT student_id, program_id, quality_point
    FROM enrollments
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    WHERE offering_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, offering_id
        ORDER BY recorded_at DESC NULLS LAST, enrollment_id DESC
    ) = 1
)
SELECT student_id, program_id, count(quality_point) AS graded_seats, avg(quality_point) AS gpa
FROM current_entries
GROUP BY ALL
HAVING gpa < 2
