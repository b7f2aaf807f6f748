SELECT
    department_id,
    CAST(recorded_at AS DATE) AS posting_date,
    count(*) AS posted,
    count(*) FILTER (quality_point < 2) AS failing,
    count(*) FILTER (CAST(recorded_at AS DATE) > end_date + 14) AS overdue
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN courses USING (course_id)
JOIN subjects USING (subject_id)
JOIN departments USING (department_id)
JOIN grades USING (grade_id)
WHERE quality_point IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY department_id, posting_date
