SELECT enrollment_id, student_id, offering_id, grade, recorded_at
FROM enrollments
JOIN grades USING (grade_id)
WHERE grade IN ('W', 'WF')
