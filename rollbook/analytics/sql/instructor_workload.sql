WITH seats AS (
    SELECT
        offering_id, student_id,
        max(credits) AS credits,
        count(*) OVER (PARTITION BY offering_id) AS class_size
    FROM enrollments
    WHERE student_id IS NOT NULL
    GROUP BY offering_id, student_id
)
SELECT
    employee_id, year, semester,
    count(DISTINCT offering_id) AS offering_count,
    count(DISTINCT course_id) AS course_count,
    count(DISTINCT student_id) AS student_count,
    CAST(coalesce(sum(credits), 0) AS BIGINT) AS credit_hours,
    count(DISTINCT offering_id) FILTER (coalesce(class_size, 0) < 10) AS below_break_even
FROM offerings
JOIN employees USING (employee_id)
JOIN terms USING (term_id)
LEFT JOIN seats USING (offering_id)
GROUP BY employee_id, year, semester
