SELECT student_id, offering_id
FROM enrollments
WHERE student_id IS NOT NULL AND offering_id IS NOT NULL
GROUP BY student_id, offering_id
