SELECT enrollment_id, student_id, offering_id, term_id, grade_id
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
WHERE end_date = DATE '2024-12-16'
