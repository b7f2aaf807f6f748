WITH calendar AS (
    SELECT
        year, semester,
        row_number() OVER (ORDER BY min(start_date) NULLS FIRST, year, semester) AS seq
    FROM terms
    WHERE year IS NOT NULL AND semester IS NOT NULL
    GROUP BY year, semester
),
semesters AS (
    SELECT
        student_id, year, semester, seq,
        avg(quality_point) AS gpa,
        sum(credits) FILTER (quality_point > 0) AS new_credits,
        sum(sum(quality_point)) OVER so_far / sum(count(quality_point)) OVER so_far AS overall
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    JOIN calendar USING (year, semester)
    GROUP BY student_id, year, semester, seq
    WINDOW so_far AS (PARTITION BY student_id ORDER BY seq)
)
SELECT
    student_id, year, semester, gpa,
    row_number() OVER (PARTITION BY student_id ORDER BY seq) AS times_honored
FROM semesters
WHERE gpa >= 3.5 AND new_credits >= 12 AND overall >= 2
