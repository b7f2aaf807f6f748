WITH gpas AS (
    SELECT student_id, program_id, student_level, avg(quality_point) AS gpa
    FROM enrollments
    JOIN grades USING (grade_id)
    JOIN students USING (student_id)
    GROUP BY ALL
)
SELECT program_id, count(gpa) AS graded_students, avg(gpa) AS mean_gpa FROM gpas GROUP BY program_id
