SELECT
    term_id,
    start_date IS NULL OR end_date IS NULL AS undated,
    coalesce(end_date < start_date, false) AS reversed,
    EXISTS (FROM terms u WHERE u.term_id < t.term_id AND u.start_date > t.start_date)
        AS out_of_order,
    (SELECT count(*) FROM offerings o WHERE o.term_id = t.term_id) AS offering_count,
    (
        SELECT count(*) FROM enrollments JOIN offerings o USING (offering_id)
        WHERE o.term_id = t.term_id
    ) AS enrollment_rows
FROM terms t
