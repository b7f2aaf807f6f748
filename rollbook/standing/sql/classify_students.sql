WITH totals AS (
    SELECT
        student_id,
        sum(quality_point) AS total_points,
        CAST(coalesce(sum(credits) FILTER (quality_point > 0), 0) AS BIGINT) AS earned_credits
    FROM students
    LEFT JOIN (enrollments JOIN grades USING (grade_id)) USING (student_id)
    GROUP BY student_id
)
SELECT totals.*, p.classification AS class_by_points, c.classification AS class_by_credits
FROM totals
LEFT JOIN classifications p ON total_points BETWEEN p.min_credits AND p.max_credits
LEFT JOIN classifications c ON earned_credits BETWEEN c.min_credits AND c.max_credits
