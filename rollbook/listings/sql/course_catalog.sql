SELECT subject, course_number, course_id, course_title
FROM courses
LEFT JOIN subjects USING (subject_id)
ORDER BY subject NULLS FIRST, course_number NULLS FIRST, course_id
