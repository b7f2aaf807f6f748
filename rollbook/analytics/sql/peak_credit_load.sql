WITH seats AS (
    SELECT student_id, start_date, end_date, max(credits) AS credits
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    WHERE credits > 0 AND start_date <= end_date
    GROUP BY student_id, offering_id, start_date, end_date
),
active_days AS (
    SELECT
        student_id, credits,
        start_date + CAST(unnest(range(end_date - start_date + 1)) AS INTEGER) AS day
    FROM seats
),
peak_days AS (
    SELECT student_id, day, CAST(sum(credits) AS BIGINT) AS peak_credits
    FROM active_days
    GROUP BY student_id, day
    QUALIFY peak_credits = max(peak_credits) OVER (PARTITION BY student_id)
)
SELECT student_id, peak_credits, min(day) AS first_peak_date, count(*) AS days_at_peak
FROM peak_days
GROUP BY ALL
