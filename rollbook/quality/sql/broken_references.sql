WITH links (link, table_name, column_name) AS (
    VALUES
    (1, 'enrollments', 'student_id'),
    (2, 'enrollments', 'offering_id'),
    (3, 'enrollments', 'grade_id'),
    (4, 'offerings', 'course_id'),
    (5, 'offerings', 'term_id'),
    (6, 'offerings', 'employee_id'),
    (7, 'courses', 'subject_id'),
    (8, 'students', 'program_id'),
    (9, 'programs', 'department_id'),
    (10, 'subjects', 'department_id')
),
uses (link, value, found) AS (
    SELECT 1, student_id, student_id IN (SELECT student_id FROM students) FROM enrollments
    UNION ALL
    SELECT 2, offering_id, offering_id IN (SELECT offering_id FROM offerings) FROM enrollments
    UNION ALL
    SELECT 3, grade_id, grade_id IN (SELECT grade_id FROM grades) FROM enrollments
    UNION ALL
    SELECT 4, course_id, course_id IN (SELECT course_id FROM courses) FROM offerings
    UNION ALL
    SELECT 5, term_id, term_id IN (SELECT term_id FROM terms) FROM offerings
    UNION ALL
    SELECT 6, employee_id, employee_id IN (SELECT employee_id FROM employees) FROM offerings
    UNION ALL
    SELECT 7, subject_id, subject_id IN (SELECT subject_id FROM subjects) FROM courses
    UNION ALL
    SELECT 8, program_id, program_id IN (SELECT program_id FROM programs) FROM students
    UNION ALL
    SELECT 9, department_id, department_id IN (SELECT department_id FROM departments) FROM programs
    UNION ALL
    SELECT 10, department_id, department_id IN (SELECT department_id FROM departments) FROM subjects
)
SELECT
    table_name, column_name,
    count(uses.link) AS row_count,
    count(uses.link) - count(value) AS null_count,
    count(value) FILTER (NOT found) AS dangling_count,
    count(DISTINCT value) FILTER (NOT found) AS dangling_values
FROM links
LEFT JOIN uses ON uses.link = links.link
GROUP BY table_name, column_name
