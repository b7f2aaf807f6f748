WITH held AS (
    SELECT *
    FROM meetings JOIN offerings USING (offering_id) JOIN terms USING (term_id)
    WHERE weekday BETWEEN 1 AND 7 AND start_date <= end_date
        AND 0 <= start_minute AND start_minute < end_minute AND end_minute <= 1440
),
colliding AS (
    SELECT
        a.offering_id,
        b.offering_id AS other_offering_id,
        count(*) FILTER (a.room_id = b.room_id) > 0 AS same_room,
        count(*) FILTER (a.employee_id = b.employee_id) > 0 AS same_instructor
    FROM held AS a
    JOIN held AS b ON a.weekday = b.weekday AND a.offering_id < b.offering_id
    WHERE a.start_minute < b.end_minute AND b.start_minute < a.end_minute
        AND a.start_date <= b.end_date AND b.start_date <= a.end_date
    GROUP BY ALL
),
seats AS (SELECT DISTINCT student_id, offering_id FROM enrollments),
shared AS (
    SELECT a.offering_id, b.offering_id AS other_offering_id, count(*) AS students
    FROM seats AS a JOIN seats AS b USING (student_id)
    GROUP BY ALL
)
SELECT colliding.*, coalesce(students, 0) AS shared_students
FROM colliding LEFT JOIN shared USING (offering_id, other_offering_id)
WHERE same_room OR same_instructor OR students > 0
