WITH term_gpas AS (
    SELECT student_id, term_id, year, semester, avg(quality_point) AS gpa
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN programs USING (program_id)
    JOIN departments USING (department_id)
    JOIN grades USING (grade_id)
    WHERE department_name IN ('Society & Culture', 'Computing & Mathematics') AND grade_id <> 9
    GROUP BY ALL
)
SELECT
    first_name, middle_name, last_name,
    low.year AS probation_year, low.semester AS probation_semester,
    later.year AS exit_year, later.semester AS exit_semester, later.gpa AS exit_gpa
FROM term_gpas low
ASOF JOIN term_gpas later ON low.student_id = later.student_id AND low.term_id < later.term_id
JOIN students ON students.student_id = low.student_id
WHERE low.gpa < 2 AND later.gpa >= 2
