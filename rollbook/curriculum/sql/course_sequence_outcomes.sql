WITH first_tries AS (
    SELECT student_id, subject_id, course_id, start_date, end_date, quality_point >= 2 AS passed
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    JOIN courses USING (course_id)
    JOIN subjects USING (subject_id)
    WHERE quality_point IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, course_id ORDER BY start_date, enrollment_id DESC
    ) = 1
)
SELECT
    a.course_id AS earlier_course_id, b.course_id AS later_course_id,
    count(*) AS student_count,
    count(*) FILTER (a.passed) AS passed_earlier,
    avg(if(b.passed, 100, 0)) FILTER (a.passed) AS pass_percent_after_pass,
    avg(if(b.passed, 100, 0)) FILTER (NOT a.passed) AS pass_percent_after_fail
FROM first_tries a
JOIN first_tries b USING (student_id, subject_id)
WHERE a.course_id <> b.course_id AND a.end_date < b.start_date
GROUP BY a.course_id, b.course_id
HAVING count(*) >= 3
