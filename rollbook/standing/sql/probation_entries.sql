WITH calendar AS (
    SELECT
        year, semester,
        row_number() OVER (ORDER BY min(start_date) NULLS FIRST, year, semester) AS seq
    FROM terms
    WHERE year IS NOT NULL AND semester IS NOT NULL
    GROUP BY year, semester
),
closings AS (
    SELECT DISTINCT
        student_id, program_id, year, semester, seq,
        avg(quality_point) OVER (PARTITION BY student_id ORDER BY seq) AS cumulative_gpa
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    JOIN calendar USING (year, semester)
    WHERE quality_point IS NOT NULL
)
SELECT
    student_id, year, semester, program_id,
    lag(cumulative_gpa) OVER (PARTITION BY student_id ORDER BY seq) AS previous_gpa,
    cumulative_gpa
FROM closings
QUALIFY cumulative_gpa < 2 AND (previous_gpa IS NULL OR previous_gpa >= 2)
