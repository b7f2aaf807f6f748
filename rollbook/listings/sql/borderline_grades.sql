SELECT enrollment_id, student_id, offering_id, grade, quality_point
FROM enrollments
JOIN grades USING (grade_id)
WHERE quality_point BETWEEN 1.5 AND 2
