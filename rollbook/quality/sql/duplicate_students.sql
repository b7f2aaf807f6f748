WITH cards AS (
    SELECT
        student_id,
        translate(trim(campus_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS card
    FROM students
)
SELECT
    student_id, card,
    min(student_id) OVER (PARTITION BY card) AS primary_student_id,
    count(*) OVER (PARTITION BY card) AS record_count,
    (SELECT count(*) FROM enrollments e WHERE e.student_id = cards.student_id) AS enrollment_rows
FROM cards
WHERE card <> ''
QUALIFY record_count > 1
