WITH sizes AS (
    SELECT course_id, term_id, count(DISTINCT student_id) AS students
    FROM offerings
    JOIN terms USING (term_id)
    JOIN courses USING (course_id)
    LEFT JOIN enrollments USING (offering_id)
    GROUP BY offering_id, course_id, term_id
)
SELECT
    course_id, term_id,
    count(*) AS sections,
    count(*) FILTER (students < 10) AS thin_sections,
    CAST(sum(students) AS BIGINT) AS seats,
    least(sections, seats // 10) AS sections_to_keep
FROM sizes
GROUP BY course_id, term_id
HAVING sections > 1 AND thin_sections > 0 AND seats >= 10
