WITH results AS (
    SELECT offering_id, department_id, quality_point
    FROM enrollments
    JOIN students USING (student_id)
    JOIN programs USING (program_id)
    JOIN grades USING (grade_id)
)
SELECT
    department_id, course_id, year, semester,
    count(*) FILTER (quality_point >= 2) AS pass_count,
    count(*) FILTER (quality_point < 2) AS fail_count,
    100 * pass_count / nullif(count(quality_point), 0) AS pass_percent,
    100 * fail_count / nullif(count(quality_point), 0) AS fail_percent
FROM offerings
JOIN terms USING (term_id)
JOIN courses USING (course_id)
JOIN subjects USING (subject_id)
JOIN departments USING (department_id)
LEFT JOIN results USING (offering_id, department_id)
WHERE year IS NOT NULL AND semester IS NOT NULL
GROUP BY department_id, course_id, year, semester
