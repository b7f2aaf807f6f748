WITH openings AS (
    SELECT DISTINCT
        student_id, program_id, year,
        coalesce(sum(credits) FILTER (quality_point > 0) OVER earlier_years, 0) AS earned
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    JOIN programs USING (program_id)
    WHERE year IS NOT NULL
    WINDOW earlier_years AS (
        PARTITION BY student_id ORDER BY year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT program_id, year, classification, count(*) AS student_count
FROM openings
LEFT JOIN classifications ON earned BETWEEN min_credits AND max_credits
GROUP BY ALL
