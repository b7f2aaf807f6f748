SELECT
    enrollment_id, student_id, offering_id,
    CASE
        WHEN grade_id = 9 THEN 'in progress'
        WHEN quality_point >= 2 THEN 'passed'
        WHEN quality_point < 2 THEN 'failed'
    END AS outcome
FROM enrollments
JOIN grades USING (grade_id)
