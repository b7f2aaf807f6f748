WITH regular AS (
    SELECT
        student_id, year, semester,
        2 * CAST(year AS BIGINT) + if(semester = 'Fall', 1, 0) AS number,
        avg(quality_point) AS gpa
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    WHERE year IS NOT NULL AND semester IN ('Spring', 'Fall')
    GROUP BY student_id, year, semester
)
SELECT
    gone.student_id, gone.year AS left_year, gone.semester AS left_semester,
    back.year AS return_year, back.semester AS return_semester,
    back.number - gone.number - 1 AS semesters_missed,
    gone.gpa AS gpa_before, back.gpa AS gpa_after
FROM regular gone
ASOF JOIN regular back ON gone.student_id = back.student_id AND gone.number < back.number
WHERE semesters_missed > 0
