WITH totals AS (
    SELECT student_id, program, sum(quality_point) AS points
    FROM enrollments
    JOIN grades USING (grade_id)
    JOIN students USING (student_id)
    JOIN programs USING (program_id)
    GROUP BY ALL
)
SELECT student_id, program, classification
FROM totals
JOIN classifications ON points BETWEEN min_credits AND max_credits
WHERE classification IN ('4th Year', 'Alumni')
