WITH known_rooms AS (
    SELECT room_id, building_id, capacity
    FROM meetings
    WHERE room_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY meeting_id DESC) = 1
),
held AS (
    SELECT DISTINCT term_id, room_id, offering_id, weekday, start_minute, end_minute, (
        SELECT count(DISTINCT student_id) FROM enrollments AS e WHERE e.offering_id = m.offering_id
    ) AS headcount
    FROM meetings AS m JOIN offerings USING (offering_id) JOIN terms USING (term_id)
    WHERE weekday BETWEEN 1 AND 7
        AND 0 <= start_minute AND start_minute < end_minute AND end_minute <= 1440
),
minutes AS (
    SELECT *, unnest(range(start_minute, end_minute)) AS minute
    FROM held JOIN known_rooms USING (room_id)
),
used AS (
    SELECT
        term_id,
        if(grouping(room_id) = 0, 'room', 'building') AS level,
        building_id,
        room_id,
        count(*) FILTER (minute = start_minute) AS meeting_count,
        count(DISTINCT (room_id, weekday, minute)) AS busy_minutes,
        CAST(100 * sum(headcount) FILTER (capacity > 0) AS DOUBLE)
            / sum(capacity) FILTER (capacity > 0) AS fill_percent,
        count(*) FILTER (minute = start_minute AND capacity > 0 AND headcount > capacity)
            AS overfull_count,
        count(DISTINCT room_id) AS used_rooms
    FROM minutes
    GROUP BY term_id, building_id, ROLLUP (room_id)
)
SELECT * EXCLUDE (used_rooms), if(level = 'room', 0, (
    SELECT count(*) FROM known_rooms AS r WHERE r.building_id IS NOT DISTINCT FROM used.building_id
) - used_rooms) AS idle_rooms
FROM used
