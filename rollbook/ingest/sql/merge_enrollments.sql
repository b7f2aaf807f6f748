SELECT student_id, offering_id, enrollment_id, grade_id, credits, recorded_at
FROM enrollments
WHERE student_id IS NOT NULL AND offering_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY student_id, offering_id ORDER BY recorded_at DESC NULLS LAST, enrollment_id DESC
) = 1
