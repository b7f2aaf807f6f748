SELECT enrollment_id, student_id, offering_id, course_id, term_id, employee_id
FROM enrollments
JOIN offerings USING (offering_id)
