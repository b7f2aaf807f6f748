SELECT enrollment_id, student_id, offering_id, semester, grade_id
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
WHERE year = '2021'
