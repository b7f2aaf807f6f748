WITH gpas AS (
    SELECT student_id, program_id, avg(quality_point) AS gpa
    FROM enrollments
    JOIN students USING (student_id)
    JOIN programs USING (program_id)
    JOIN grades USING (grade_id)
    WHERE quality_point IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (PARTITION BY program_id ORDER BY gpa DESC) AS program_rank,
    rank() OVER (ORDER BY gpa DESC) AS overall_rank,
    100 * cume_dist() OVER (ORDER BY gpa) AS percentile
FROM gpas
