SELECT
    student_id, year, semester,
    avg(quality_point) AS gpa,
    max(gpa) OVER (PARTITION BY student_id) AS best_gpa
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN students USING (student_id)
JOIN grades USING (grade_id)
WHERE year IS NOT NULL AND semester IS NOT NULL
GROUP BY student_id, year, semester
