SELECT
    enrollment_id, student_id, offering_id,
    lag(enrollment_id) OVER seat AS previous_enrollment_id,
    lag(grade_id) OVER seat AS old_grade_id,
    grade_id AS new_grade_id,
    recorded_at AS changed_at
FROM (SELECT DISTINCT * FROM enrollments)
WHERE student_id IS NOT NULL AND offering_id IS NOT NULL AND recorded_at IS NOT NULL
  AND grade_id <> 9
WINDOW seat AS (PARTITION BY student_id, offering_id ORDER BY recorded_at, enrollment_id)
QUALIFY old_grade_id <> new_grade_id
