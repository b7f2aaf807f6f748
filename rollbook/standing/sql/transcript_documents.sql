WITH calendar AS (
    SELECT
        year, semester,
        row_number() OVER (ORDER BY min(start_date) NULLS FIRST, year, semester) AS seq
    FROM terms
    WHERE year IS NOT NULL AND semester IS NOT NULL
    GROUP BY year, semester
),
entries AS (
    SELECT
        student_id, seq, year, semester, offering_id, quality_point,
        avg(quality_point) OVER so_far AS cumulative_gpa,
        CAST(coalesce(sum(credits) FILTER (quality_point > 0) OVER so_far, 0) AS BIGINT)
            AS earned_credits
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN grades USING (grade_id)
    JOIN calendar USING (year, semester)
    WINDOW so_far AS (PARTITION BY student_id ORDER BY seq)
),
summaries AS (
    SELECT
        student_id, seq,
        struct_pack(
            year, semester,
            offering_ids := list(DISTINCT offering_id ORDER BY offering_id),
            gpa := avg(quality_point),
            cumulative_gpa := cumulative_gpa,
            earned_credits := earned_credits
        ) AS summary
    FROM entries
    GROUP BY student_id, seq, year, semester, cumulative_gpa, earned_credits
)
SELECT
    student_id, first_name, last_name,
    coalesce(list(summary ORDER BY seq) FILTER (seq IS NOT NULL), []) AS semesters
FROM students
LEFT JOIN summaries USING (student_id)
GROUP BY student_id, first_name, last_name
