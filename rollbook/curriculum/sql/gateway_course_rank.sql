WITH RECURSIVE calendar AS (
    SELECT
        year, semester,
        row_number() OVER (ORDER BY min(start_date) NULLS FIRST, year, semester) AS seq
    FROM terms
    WHERE year IS NOT NULL AND semester IS NOT NULL
    GROUP BY year, semester
),
taken AS (
    SELECT DISTINCT
        student_id, course_id, dense_rank() OVER (PARTITION BY student_id ORDER BY seq) AS step
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN courses USING (course_id)
    JOIN calendar USING (year, semester)
),
edges AS (
    SELECT
        later.course_id AS source, earlier.course_id AS target,
        count(DISTINCT student_id)
            / sum(count(DISTINCT student_id)) OVER (PARTITION BY later.course_id) AS share
    FROM taken later
    JOIN taken earlier USING (student_id)
    WHERE later.step = earlier.step + 1 AND later.course_id <> earlier.course_id
    GROUP BY later.course_id, earlier.course_id
),
nodes AS (
    SELECT course_id, count(*) OVER () AS n, course_id NOT IN (SELECT source FROM edges) AS dead_end
    FROM (SELECT DISTINCT course_id FROM taken)
),
scores (iteration, course_id, n, dead_end, score) AS (
    SELECT 0, course_id, n, dead_end, 1 / n FROM nodes
    UNION ALL
    SELECT
        iteration + 1, course_id, n, dead_end,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * share) AS inflow
        FROM scores JOIN edges ON source = course_id
        GROUP BY target
    ) ON target = course_id
    WHERE iteration < 20
)
SELECT course_id, score FROM scores WHERE iteration = 20
