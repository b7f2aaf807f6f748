WITH graded AS (
    SELECT
        student_id, credits, quality_point,
        row_number() OVER (
            PARTITION BY student_id, course_id ORDER BY end_date DESC NULLS LAST, enrollment_id DESC
        ) = 1 AS is_last
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    JOIN courses USING (course_id)
    WHERE quality_point IS NOT NULL
),
gpas AS (
    SELECT
        student_id,
        avg(quality_point) AS plain_gpa,
        sum(quality_point * credits) FILTER (credits > 0) / sum(credits) FILTER (credits > 0)
            AS weighted_gpa,
        avg(quality_point) FILTER (is_last) AS replacement_gpa
    FROM graded
    GROUP BY student_id
)
SELECT
    *, len(list_distinct([plain_gpa < 2, weighted_gpa < 2, replacement_gpa < 2])) = 2
        AS standing_differs
FROM gpas
