WITH calendar AS (
    SELECT year, semester, min(start_date) AS opening
    FROM terms
    GROUP BY year, semester
    HAVING opening IS NOT NULL
),
attended AS (
    SELECT DISTINCT student_id, year, semester, opening
    FROM enrollments
    JOIN students USING (student_id)
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN calendar USING (year, semester)
),
placed AS (
    SELECT *, (
        SELECT program_id
        FROM program_history JOIN programs USING (program_id)
        WHERE program_history.student_id = attended.student_id AND declared_on <= opening
        ORDER BY declared_on DESC, declaration_id DESC
        LIMIT 1
    ) AS program_id
    FROM attended
),
moves AS (
    SELECT
        year, semester,
        row_number() OVER in_time = 1 AS entering,
        lag(program_id) OVER in_time AS from_program_id,
        program_id
    FROM placed
    WINDOW in_time AS (PARTITION BY student_id ORDER BY opening, year, semester)
)
SELECT *, count(*) AS student_count FROM moves GROUP BY ALL
