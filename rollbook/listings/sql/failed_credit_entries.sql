SELECT enrollment_id, student_id, offering_id, grade, credits
FROM enrollments
JOIN grades USING (grade_id)
WHERE grade_id <> 9 AND quality_point < 2 AND credits > 0
