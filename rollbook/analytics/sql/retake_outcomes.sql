WITH attempts AS (
    SELECT student_id, course_id, enrollment_id, end_date, quality_point
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    JOIN courses USING (course_id)
    WHERE quality_point IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, offering_id
        ORDER BY recorded_at DESC NULLS LAST, enrollment_id DESC
    ) = 1
),
tries AS (
    SELECT course_id, list(quality_point ORDER BY end_date NULLS FIRST, enrollment_id) AS points
    FROM attempts
    GROUP BY student_id, course_id
)
SELECT
    course_id,
    count(*) AS failed_first,
    count(*) FILTER (len(points) > 1) AS retook,
    count(*) FILTER (points[-1] >= 2) AS passed_last,
    avg(points[-1] - points[1]) FILTER (len(points) > 1) AS mean_gain
FROM tries
WHERE points[1] < 2
GROUP BY course_id
