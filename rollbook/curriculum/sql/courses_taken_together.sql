WITH taken AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY student_id, year, semester) AS schedule, course_id
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN courses USING (course_id)
    WHERE year IS NOT NULL AND semester IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY course_id) AS schedules FROM taken)
SELECT
    a.course_id AS course_a, b.course_id AS course_b,
    count(*) AS together,
    a.schedules AS schedules_a, b.schedules AS schedules_b,
    count(*) * (SELECT max(schedule) FROM taken) / (a.schedules * b.schedules) AS lift
FROM counted a
JOIN counted b ON a.schedule = b.schedule AND a.course_id < b.course_id
GROUP BY a.course_id, b.course_id, a.schedules, b.schedules
HAVING count(*) >= 3
