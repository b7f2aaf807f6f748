WITH entries AS (
    SELECT
        student_id, offering_id, term_id, recorded_at, enrollment_id, quality_point,
        CAST(recorded_at AS DATE) <= end_date + 14 AS on_time
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    WHERE recorded_at IS NOT NULL AND end_date IS NOT NULL
),
views AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY student_id, offering_id ORDER BY recorded_at DESC, enrollment_id DESC
        ) = 1 AS is_current,
        row_number() OVER (
            PARTITION BY student_id, offering_id, on_time
            ORDER BY recorded_at DESC, enrollment_id DESC
        ) = 1 AND on_time AS was_reported
    FROM entries
)
SELECT
    student_id, term_id,
    avg(quality_point) FILTER (was_reported) AS reported_gpa,
    avg(quality_point) FILTER (is_current) AS current_gpa,
    coalesce(reported_gpa < 2, false) <> coalesce(current_gpa < 2, false) AS standing_changed
FROM views
GROUP BY student_id, term_id
HAVING reported_gpa IS DISTINCT FROM current_gpa
