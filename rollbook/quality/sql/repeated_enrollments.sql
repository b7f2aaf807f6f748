SELECT
    student_id, offering_id,
    count(*) AS row_count,
    count(DISTINCT enrollment_id) AS entry_count,
    CASE
        WHEN entry_count = 1 THEN 'copy'
        WHEN count(DISTINCT [grade_id, credits]) = 1 THEN 'double_entry'
        ELSE 'conflict'
    END AS kind
FROM enrollments
WHERE student_id IS NOT NULL AND offering_id IS NOT NULL
GROUP BY student_id, offering_id
HAVING count(*) > 1
