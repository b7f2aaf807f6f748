WITH seats AS (
    SELECT offering_id, student_id, min(recorded_at) AS moment
    FROM enrollments
    JOIN offerings USING (offering_id)
    WHERE student_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    offering_id,
    count(*) AS student_count,
    count(*) >= 10 AS breaks_even,
    list(moment ORDER BY moment NULLS LAST)[10] AS break_even_at
FROM seats
GROUP BY offering_id
