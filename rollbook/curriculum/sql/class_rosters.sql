SELECT
    offering_id, student_id,
    row_number() OVER (
        PARTITION BY offering_id
        ORDER BY last_name NULLS FIRST, first_name NULLS FIRST, middle_name NULLS FIRST, student_id
    ) AS seat_no,
    count(*) OVER (PARTITION BY offering_id) AS class_size
FROM (SELECT DISTINCT offering_id, student_id FROM enrollments)
JOIN offerings USING (offering_id)
JOIN students USING (student_id)
