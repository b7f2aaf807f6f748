WITH passes AS (
    SELECT
        semester, year, start_date, end_date,
        sum(quality_point) AS points,
        count(DISTINCT student_id) AS student_count
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN programs USING (program_id)
    JOIN grades USING (grade_id)
    WHERE program = 'Applied Computing'
      AND grade IN ('A', 'B+', 'B', 'C+', 'C') AND grade_id <> 9 AND quality_point >= 2
    GROUP BY ALL
)
SELECT semester, year, start_date, end_date, classification, student_count
FROM passes
LEFT JOIN classifications ON points BETWEEN min_credits AND max_credits
