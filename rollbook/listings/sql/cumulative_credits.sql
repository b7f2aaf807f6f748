WITH calendar AS (
    SELECT
        year, semester,
        row_number() OVER (ORDER BY min(start_date) NULLS FIRST, year, semester) AS seq
    FROM terms
    WHERE year IS NOT NULL AND semester IS NOT NULL
    GROUP BY year, semester
)
SELECT
    student_id, year, semester,
    CAST(coalesce(sum(credits) FILTER (quality_point > 0), 0) AS BIGINT) AS new_credits,
    CAST(sum(new_credits) OVER so_far AS BIGINT) AS earned_credits
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN students USING (student_id)
JOIN grades USING (grade_id)
JOIN calendar USING (year, semester)
GROUP BY student_id, year, semester, seq
WINDOW so_far AS (PARTITION BY student_id ORDER BY seq)
