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
        avg(quality_point) OVER so_far AS gpa,
        sum(credits) FILTER (quality_point > 0) OVER so_far AS earned
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    JOIN programs USING (program_id)
    JOIN calendar USING (year, semester)
    WINDOW so_far AS (PARTITION BY student_id ORDER BY seq)
),
graduations AS (
    SELECT student_id, min(seq) AS graduation FROM closings WHERE earned >= 120 GROUP BY student_id
)
SELECT
    program_id, year, semester,
    count(*) AS student_count,
    avg(gpa) AS program_gpa,
    count(*) FILTER (gpa < 2) AS probation_count,
    count(*) FILTER (seq = graduation) AS graduate_count
FROM closings
LEFT JOIN graduations USING (student_id)
GROUP BY ALL
