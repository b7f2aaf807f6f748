SELECT
    CASE
        WHEN year IS NULL THEN 'total'
        WHEN department_id IS NULL THEN 'year'
        WHEN subject_id IS NULL THEN 'department'
        ELSE 'subject'
    END AS level,
    year, department_id, subject_id,
    count(*) AS enrollment_rows,
    CAST(coalesce(sum(credits), 0) AS BIGINT) AS credit_hours,
    count(DISTINCT student_id) AS student_count
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN courses USING (course_id)
JOIN subjects USING (subject_id)
JOIN departments USING (department_id)
WHERE year IS NOT NULL
GROUP BY ROLLUP (year, department_id, subject_id)
HAVING count(*) > 0
