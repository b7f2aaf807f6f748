WITH totals AS (
    SELECT
        student_id,
        CAST(coalesce(sum(credits) FILTER (quality_point > 0), 0) AS BIGINT) AS earned_credits
    FROM enrollments
    JOIN grades USING (grade_id)
    JOIN students USING (student_id)
    GROUP BY student_id
)
SELECT totals.*, classification
FROM totals
LEFT JOIN classifications ON earned_credits BETWEEN min_credits AND max_credits
