SELECT offering_id, count(DISTINCT student_id) AS student_count
FROM enrollments
JOIN offerings USING (offering_id)
GROUP BY offering_id
HAVING student_count > 30
