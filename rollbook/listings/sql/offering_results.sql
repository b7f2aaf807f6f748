SELECT
    offering_id,
    count(*) FILTER (quality_point >= 2) AS pass_count,
    count(*) FILTER (quality_point < 2) AS fail_count,
    count(*) FILTER (grade_id = 9) AS in_progress_count
FROM enrollments
JOIN grades USING (grade_id)
GROUP BY offering_id
