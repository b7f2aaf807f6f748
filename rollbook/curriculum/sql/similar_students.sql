WITH taken AS (
    SELECT student_id, course_id, count(*) OVER (PARTITION BY student_id) AS size
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN courses USING (course_id)
    JOIN students USING (student_id)
    GROUP BY student_id, course_id
    QUALIFY size >= 10
)
SELECT
    a.student_id AS student_a, b.student_id AS student_b,
    count(*) AS shared_courses,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM taken a
JOIN taken b ON a.course_id = b.course_id AND a.student_id < b.student_id
GROUP BY a.student_id, b.student_id, a.size, b.size
HAVING similarity >= 0.5
