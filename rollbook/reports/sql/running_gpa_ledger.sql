WITH ledger AS (
    SELECT
        student_id, enrollment_id, term_id, year, semester,
        count(*) OVER so_far AS position,
        avg(quality_point) OVER so_far AS running_gpa,
        CAST(sum(credits) OVER so_far AS BIGINT) AS running_credits
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    WHERE grade_id <> 9
    WINDOW so_far AS (
        PARTITION BY student_id ORDER BY start_date NULLS FIRST, enrollment_id
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT
    student_id, position, enrollment_id, term_id, running_gpa, running_credits,
    max(running_gpa) OVER (PARTITION BY student_id, year, semester) AS semester_peak_gpa
FROM ledger
