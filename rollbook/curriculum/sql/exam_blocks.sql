WITH RECURSIVE seats AS (
    SELECT DISTINCT student_id, term_id, offering_id
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
),
clashes AS (
    SELECT DISTINCT a.offering_id AS from_id, b.offering_id AS to_id
    FROM seats a
    JOIN seats b USING (student_id, term_id)
),
-- A block's least offering has no smaller neighbor, so only such offerings need to be followed.
reached (offering_id, origin) AS (
    SELECT offering_id, offering_id
    FROM offerings
    JOIN terms USING (term_id)
    WHERE offering_id NOT IN (SELECT from_id FROM clashes WHERE to_id < from_id)
    UNION
    SELECT to_id, origin FROM reached JOIN clashes ON from_id = offering_id WHERE to_id > origin
),
blocks AS (SELECT offering_id, min(origin) AS block_id FROM reached GROUP BY offering_id),
sizes AS (
    SELECT
        block_id,
        count(DISTINCT offering_id) AS block_offerings,
        count(DISTINCT student_id) AS block_students
    FROM blocks
    LEFT JOIN seats USING (offering_id)
    GROUP BY block_id
)
SELECT offering_id, term_id, block_id, block_offerings, block_students
FROM blocks
JOIN offerings USING (offering_id)
JOIN sizes USING (block_id)
