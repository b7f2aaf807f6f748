WITH audited AS (
    SELECT student_id, program_id, coalesce(max(declared_on), DATE '2024-11-20') AS catalog_date
    FROM students
    JOIN programs USING (program_id)
    LEFT JOIN program_history USING (student_id, program_id)
    GROUP BY student_id, program_id
),
seats AS (
    SELECT student_id, offering_id, course_id, grade_id
    FROM enrollments JOIN offerings USING (offering_id) JOIN courses USING (course_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY student_id, offering_id ORDER BY recorded_at DESC NULLS LAST, enrollment_id DESC
    )
)
SELECT
    student_id, requirement_id, program_id, catalog_date,
    arg_max_null(requirement, option_id) AS requirement,
    count(DISTINCT offering_id) AS attempts,
    count(*) FILTER (grade_id = 9) > 0 AS in_progress
FROM audited
JOIN requirement_courses USING (program_id)
LEFT JOIN seats USING (student_id, course_id)
LEFT JOIN grades USING (grade_id)
WHERE requirement_id IS NOT NULL
    AND (valid_from IS NULL OR valid_from <= catalog_date)
    AND (valid_to IS NULL OR catalog_date <= valid_to)
GROUP BY student_id, requirement_id, program_id, catalog_date
HAVING count(*) FILTER (grade_id <> 9 AND quality_point >= 2) = 0
