WITH results AS (
    SELECT
        course_id, employee_id,
        count(*) AS graded,
        count(*) FILTER (quality_point >= 2) AS passed,
        sum(quality_point) AS points
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN courses USING (course_id)
    JOIN employees USING (employee_id)
    JOIN grades USING (grade_id)
    WHERE quality_point IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.course_id, own.employee_id,
    own.graded AS own_rows,
    CAST(sum(peer.graded) AS BIGINT) AS peer_rows,
    own.points / own.graded AS own_mean,
    sum(peer.points) / sum(peer.graded) AS peer_mean,
    100 * own.passed / own.graded AS own_pass_percent,
    100 * sum(peer.passed) / sum(peer.graded) AS peer_pass_percent
FROM results own
JOIN results peer ON peer.course_id = own.course_id AND peer.employee_id <> own.employee_id
GROUP BY ALL
