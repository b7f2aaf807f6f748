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
        student_id, program_id, year, semester,
        bool_and(coalesce(quality_point >= 2, false)) OVER (PARTITION BY student_id, seq) AS passed,
        coalesce(sum(credits) FILTER (quality_point > 0) OVER so_far, 0) AS earned
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    JOIN programs USING (program_id)
    JOIN calendar USING (year, semester)
    WINDOW so_far AS (PARTITION BY student_id ORDER BY seq)
)
SELECT
    program_id, year, semester, classification,
    count(*) AS student_count,
    count(*) FILTER (passed) AS passed_all_count
FROM closings
LEFT JOIN classifications ON earned BETWEEN min_credits AND max_credits
GROUP BY ALL
