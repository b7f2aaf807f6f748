WITH calendar AS (
    SELECT
        year, semester,
        row_number() OVER (ORDER BY min(start_date) NULLS FIRST, year, semester) AS seq
    FROM terms
    WHERE year IS NOT NULL AND semester IS NOT NULL
    GROUP BY year, semester
),
closings AS (
    SELECT
        student_id, program_id, year,
        dense_rank() OVER so_far AS semester_no,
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
careers AS (
    SELECT
        program_id,
        min(year) FILTER (semester_no = 1) AS entry_year,
        min(semester_no) FILTER (earned >= 120) AS duration
    FROM closings
    GROUP BY student_id, program_id
)
SELECT
    program_id, entry_year,
    count(*) AS cohort_size,
    count(duration) AS graduate_count,
    avg(duration) AS mean_semesters,
    median(duration) AS median_semesters
FROM careers
GROUP BY ALL
