WITH demand AS (
    SELECT subject_id, semester, year, count(DISTINCT [student_id, offering_id]) AS seats
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN courses USING (course_id)
    JOIN subjects USING (subject_id)
    WHERE student_id IS NOT NULL AND year IS NOT NULL AND semester IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT subject_id, semester, year, coalesce(seats, 0) AS seats
    FROM (SELECT DISTINCT subject_id, semester FROM demand)
    JOIN (SELECT DISTINCT semester, year FROM demand) USING (semester)
    LEFT JOIN demand USING (subject_id, semester, year)
),
lines AS (
    SELECT
        subject_id, semester,
        CAST(count(*) AS INTEGER) AS years_used,
        max(year) + 1 AS forecast_year,
        CASE years_used
            WHEN 1 THEN max(seats)
            ELSE regr_intercept(seats, year) + regr_slope(seats, year) * forecast_year
        END AS trend
    FROM series
    GROUP BY subject_id, semester
)
SELECT * EXCLUDE (trend), if(trend < 0.001, 0, trend) AS forecast_seats FROM lines
