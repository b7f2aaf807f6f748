SELECT student_id, CAST(sum(credits) AS BIGINT) AS attempted_credits
FROM enrollments
JOIN students USING (student_id)
GROUP BY student_id
