SELECT
    student_id,
    min(end_date) FILTER (quality_point < 2) AS first_failure,
    max(end_date) FILTER (quality_point < 2) AS latest_failure
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN students USING (student_id)
JOIN grades USING (grade_id)
GROUP BY student_id
