SELECT
    course_id,
    count(*) AS enrollment_rows,
    count(*) FILTER (grade_id <> 9 AND grade = 'A') AS n_a,
    count(*) FILTER (grade_id <> 9 AND grade = 'B+') AS n_b_plus,
    count(*) FILTER (grade_id <> 9 AND grade = 'B') AS n_b,
    count(*) FILTER (grade_id <> 9 AND grade = 'C+') AS n_c_plus,
    count(*) FILTER (grade_id <> 9 AND grade = 'C') AS n_c,
    count(*) FILTER (grade_id <> 9 AND grade = 'D+') AS n_d_plus,
    count(*) FILTER (grade_id <> 9 AND grade = 'D') AS n_d,
    count(*) FILTER (grade_id <> 9 AND grade = 'F') AS n_f,
    count(*) FILTER (grade_id = 9) AS n_in_progress,
    enrollment_rows - n_a - n_b_plus - n_b - n_c_plus - n_c - n_d_plus - n_d - n_f - n_in_progress
        AS n_other,
    avg(quality_point) AS mean_points,
    median(quality_point) AS median_points
FROM enrollments
JOIN offerings USING (offering_id)
JOIN courses USING (course_id)
LEFT JOIN grades USING (grade_id)
GROUP BY course_id
