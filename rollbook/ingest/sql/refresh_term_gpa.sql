SELECT
    student_id, term_id,
    count(*) AS graded_rows,
    avg(quality_point) AS gpa,
    CASE count(*) FILTER (recorded_at >= TIMESTAMP '2024-06-01')
        WHEN 0 THEN 'kept'
        WHEN count(*) THEN 'added'
        ELSE 'revised'
    END AS status
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN students USING (student_id)
JOIN grades USING (grade_id)
WHERE quality_point IS NOT NULL
GROUP BY student_id, term_id
