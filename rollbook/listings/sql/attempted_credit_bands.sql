WITH totals AS (
    SELECT student_id, CAST(sum(credits) AS BIGINT) AS attempted_credits
    FROM enrollments
    JOIN students USING (student_id)
    GROUP BY student_id
)
SELECT totals.*, classification
FROM totals
LEFT JOIN classifications ON attempted_credits BETWEEN min_credits AND max_credits
