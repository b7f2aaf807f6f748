WITH ledger AS (
    SELECT
        student_id, program, year, semester,
        avg(quality_point) OVER so_far AS gpa,
        sum(credits) OVER so_far AS attempted
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN programs USING (program_id)
    JOIN grades USING (grade_id)
    WHERE program <> 'Behavioral Science' AND grade_id <> 9
    WINDOW so_far AS (
        PARTITION BY student_id ORDER BY start_date NULLS FIRST, enrollment_id
        ROWS UNBOUNDED PRECEDING
    )
),
peaks AS (
    SELECT student_id, program, year, semester, max(gpa) AS gpa, max(attempted) AS attempted
    FROM ledger
    GROUP BY ALL
)
SELECT
    program,
    count(*) AS student_count,
    avg(gpa) AS program_gpa,
    count(*) FILTER (gpa < 2) AS probation_count,
    count(*) FILTER (attempted >= 120) AS graduate_count,
    semester, year
FROM peaks
GROUP BY ALL
