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
low AS (SELECT * FROM closings WHERE cumulative_gpa < 2),
good AS (SELECT * FROM closings WHERE cumulative_gpa >= 2)
SELECT
    good.student_id, good.year, good.semester,
    arg_max(low.cumulative_gpa, low.seq) AS previous_gpa,
    good.cumulative_gpa,
    arg_min(low.year, low.seq) AS entry_year,
    arg_min(low.semester, low.seq) AS entry_semester,
    count(*) AS semesters_on_probation
FROM low
ASOF JOIN good ON low.student_id = good.student_id AND low.seq < good.seq
GROUP BY ALL
