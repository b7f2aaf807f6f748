WITH core AS (
    SELECT course_id, employee_id, program_id, student_level
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
),
kept (reports, kept_rows) AS (
    SELECT ['transcripts'], count(student_level)
    FROM core JOIN programs USING (program_id) JOIN employees USING (employee_id)
    JOIN courses USING (course_id) JOIN subjects USING (subject_id)
    UNION ALL
    SELECT ['classification_headcount'], count(*)
    FROM enrollments JOIN grades USING (grade_id)
    JOIN students USING (student_id) JOIN programs USING (program_id)
    UNION ALL
    SELECT ['passing_students_by_term', 'program_scorecard'], count(*)
    FROM core JOIN programs USING (program_id)
    UNION ALL
    SELECT ['course_pass_rates', 'low_enrollment_courses', 'gpa_distribution'], count(*)
    FROM core JOIN courses USING (course_id) JOIN subjects USING (subject_id)
    JOIN departments USING (department_id) JOIN programs USING (program_id)
    UNION ALL
    SELECT ['probation_students'], count(*)
    FROM core JOIN courses USING (course_id)
    JOIN programs USING (program_id) JOIN departments USING (department_id)
    UNION ALL
    SELECT ['probation_exits'], count(*)
    FROM core JOIN programs USING (program_id) JOIN departments USING (department_id)
    UNION ALL
    SELECT ['repeated_courses'], count(*)
    FROM core JOIN courses USING (course_id)
)
SELECT
    unnest(reports) AS report,
    kept_rows,
    (SELECT count(*) FROM enrollments) - kept_rows AS lost_rows
FROM kept
