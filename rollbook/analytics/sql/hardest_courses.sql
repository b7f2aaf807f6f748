WITH rates AS (
    SELECT
        department_id, year, course_id,
        count(*) AS graded_rows,
        count(*) FILTER (quality_point < 2) AS fail_count,
        100 * fail_count / graded_rows AS fail_percent
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN courses USING (course_id)
    JOIN subjects USING (subject_id)
    JOIN departments USING (department_id)
    JOIN grades USING (grade_id)
    WHERE quality_point IS NOT NULL AND year IS NOT NULL
    GROUP BY department_id, year, course_id
    HAVING graded_rows >= 10
)
SELECT
    department_id, year,
    CAST(row_number() OVER hardest_first AS INTEGER) AS place,
    course_id, graded_rows, fail_count, fail_percent
FROM rates
WINDOW hardest_first AS (
    PARTITION BY department_id, year ORDER BY fail_percent DESC, graded_rows DESC, course_id
)
QUALIFY place <= 5
