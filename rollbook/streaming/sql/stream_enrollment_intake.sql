SELECT DISTINCT enrollments.*, course_id, term_id
FROM enrollments
LEFT JOIN offerings USING (offering_id)
