SELECT
    offering_id,
    count(*) AS enrollment_rows,
    count(grade_id) AS with_grade,
    count(credits) AS with_credits
FROM enrollments
GROUP BY offering_id
