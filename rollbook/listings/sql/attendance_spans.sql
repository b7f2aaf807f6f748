SELECT
    student_id, min(start_date) AS attended_from, max(end_date) AS attended_until,
    min(course_number) AS lowest_course_number, max(course_number) AS highest_course_number
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN students USING (student_id)
LEFT JOIN courses USING (course_id)
GROUP BY student_id
