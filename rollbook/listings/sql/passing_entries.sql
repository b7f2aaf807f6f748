SELECT enrollment_id, student_id, offering_id, grade_id
FROM enrollments
JOIN grades USING (grade_id)
WHERE quality_point >= 2 AND grade_id <> 9 AND grade IN ('A', 'B+', 'B', 'C+', 'C')
