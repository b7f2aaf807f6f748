WITH screened AS (
    SELECT
        e.enrollment_id, e.student_id, e.offering_id,
        CASE
            WHEN s.student_id IS NULL THEN 'student'
            WHEN o.offering_id IS NULL THEN 'offering'
            WHEN g.grade_id IS NULL THEN 'grade'
            WHEN t.term_id IS NULL THEN 'term'
            WHEN c.course_id IS NULL THEN 'course'
            WHEN e.credits IS NULL OR e.credits < 0 THEN 'credits'
        END AS reason
    FROM enrollments e
    LEFT JOIN students s ON s.student_id = e.student_id
    LEFT JOIN offerings o ON o.offering_id = e.offering_id
    LEFT JOIN grades g ON g.grade_id = e.grade_id
    LEFT JOIN terms t ON t.term_id = o.term_id
    LEFT JOIN courses c ON c.course_id = o.course_id
)
SELECT enrollment_id, student_id, offering_id, reason, count(*) AS copies
FROM screened
WHERE reason IS NOT NULL
GROUP BY ALL
