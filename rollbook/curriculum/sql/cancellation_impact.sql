WITH seats AS (
    SELECT DISTINCT student_id, offering_id FROM enrollments WHERE student_id IS NOT NULL
),
thin AS (
    SELECT offering_id, course_id, term_id, count(student_id) AS student_count
    FROM offerings JOIN courses USING (course_id) JOIN terms USING (term_id)
    LEFT JOIN seats USING (offering_id)
    GROUP BY ALL HAVING student_count < 10
),
alternatives AS (
    SELECT thin.offering_id, other.offering_id AS other_id
    FROM thin JOIN offerings other USING (course_id, term_id)
    WHERE other.offering_id <> thin.offering_id
),
held AS (
    SELECT offering_id, weekday, start_minute, end_minute, start_date, end_date
    FROM meetings JOIN offerings USING (offering_id) JOIN terms USING (term_id)
    WHERE weekday BETWEEN 1 AND 7 AND 0 <= start_minute AND start_minute < end_minute
        AND end_minute <= 1440 AND start_date <= end_date
),
moves AS (SELECT student_id, offering_id, other_id FROM alternatives JOIN seats USING (offering_id)),
clashing AS (
    SELECT moves.*
    FROM moves
    JOIN seats kept ON kept.student_id = moves.student_id AND kept.offering_id <> moves.offering_id
    JOIN held a ON a.offering_id = kept.offering_id
    JOIN held b ON b.offering_id = moves.other_id AND b.weekday = a.weekday
    WHERE a.start_minute < b.end_minute AND b.start_minute < a.end_minute
        AND a.start_date <= b.end_date AND b.start_date <= a.end_date
),
movable AS (
    SELECT student_id, offering_id, true AS can_move FROM (FROM moves EXCEPT FROM clashing)
    UNION
    SELECT moves.student_id, moves.offering_id, true
    FROM moves JOIN seats ON seats.student_id = moves.student_id AND seats.offering_id = other_id
),
majors AS (
    SELECT student_id, program_id, coalesce(max(declared_on), DATE '2024-11-20') AS catalog_date
    FROM students JOIN programs USING (program_id)
    LEFT JOIN program_history USING (student_id, program_id)
    GROUP BY ALL
),
required AS (
    SELECT DISTINCT student_id, offering_id, true AS is_required
    FROM thin JOIN seats USING (offering_id) JOIN majors USING (student_id)
    JOIN requirement_courses USING (program_id, course_id)
    WHERE requirement_id IS NOT NULL
        AND coalesce(valid_from <= catalog_date, true) AND coalesce(catalog_date <= valid_to, true)
)
SELECT
    offering_id, course_id, term_id, student_count,
    (SELECT count(*) FROM alternatives a WHERE a.offering_id = thin.offering_id) AS other_sections,
    count(student_id) FILTER (WHERE can_move IS NULL) AS stranded_count,
    count(is_required) AS required_count,
    count(is_required) FILTER (WHERE can_move IS NULL) AS blocked_count
FROM thin
LEFT JOIN seats USING (offering_id)
LEFT JOIN movable USING (student_id, offering_id)
LEFT JOIN required USING (student_id, offering_id)
GROUP BY thin.offering_id, course_id, term_id, student_count
