SELECT DISTINCT
    student_id, year, semester,
    avg(quality_point) OVER (PARTITION BY student_id, year, semester) AS gpa,
    avg(quality_point) OVER (PARTITION BY program_id, year, semester) AS program_gpa
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN students USING (student_id)
JOIN grades USING (grade_id)
WHERE year IS NOT NULL AND semester IS NOT NULL AND program_id IS NOT NULL
