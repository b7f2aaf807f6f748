WITH current_entries AS (
    SELECT offering_id, grade_id
    FROM enrollments
    WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, offering_id
        ORDER BY recorded_at DESC NULLS LAST, enrollment_id DESC
    ) = 1
)
SELECT
    offering_id, employee_id,
    count(*) AS seats,
    count(*) FILTER (grade_id = 9) AS open_seats,
    CAST(DATE '2024-11-20' - end_date AS INTEGER) AS days_overdue
FROM current_entries
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
WHERE end_date < DATE '2024-11-20'
GROUP BY offering_id, employee_id, end_date
HAVING open_seats > 0
