SELECT term_id, count(DISTINCT student_id) AS student_count, count(*) AS enrollment_rows
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
GROUP BY term_id
