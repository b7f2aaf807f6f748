WITH totals AS (
    SELECT student_id, sum(quality_point) AS points
    FROM enrollments
    JOIN students USING (student_id)
    JOIN programs USING (program_id)
    JOIN grades USING (grade_id)
    WHERE program = 'Data & Information Systems'
    GROUP BY student_id
)
SELECT count(*) AS student_count
FROM totals
JOIN classifications ON points BETWEEN min_credits AND max_credits
WHERE classification = 'Alumni'
HAVING count(*) > 0
