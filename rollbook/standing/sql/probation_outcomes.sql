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
),
first_entries AS (
    SELECT student_id, program_id, min(seq) AS entry_seq, arg_min(year, seq) AS entry_year
    FROM closings
    WHERE cumulative_gpa < 2
    GROUP BY ALL
),
afterwards AS (
    SELECT f.student_id, f.program_id, entry_year, max(cumulative_gpa) AS best_gpa
    FROM first_entries f
    LEFT JOIN closings c ON c.student_id = f.student_id AND c.seq > entry_seq
    GROUP BY ALL
)
SELECT
    program_id, entry_year,
    count(*) AS student_count,
    count(*) FILTER (best_gpa >= 2) AS recovered,
    count(*) FILTER (best_gpa < 2) AS still_low,
    count(*) FILTER (best_gpa IS NULL) AS no_later_grades
FROM afterwards
GROUP BY ALL
