WITH RECURSIVE years AS (
    SELECT DISTINCT
        student_id, program_id, year,
        coalesce(sum(credits) FILTER (quality_point > 0) OVER so_far, 0) AS earned
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN grades USING (grade_id)
    JOIN programs USING (program_id)
    WHERE year IS NOT NULL
    WINDOW so_far AS (PARTITION BY student_id ORDER BY year)
),
moves AS (
    SELECT
        program_id,
        CAST(least(greatest(earned, 0) // 30, 4) AS INTEGER) AS stage,
        lead(stage) OVER (PARTITION BY student_id ORDER BY year) AS next_stage
    FROM years
    QUALIFY year <= 2022 AND stage < 4
),
starts AS (SELECT program_id, stage, count(*) AS move_count FROM moves GROUP BY ALL),
chain AS (
    SELECT program_id, stage, next_stage, count(*) / any_value(move_count) AS share
    FROM moves JOIN starts USING (program_id, stage)
    GROUP BY ALL
    UNION
    SELECT program_id, 4, 4, 1 FROM starts
),
walks (program_id, origin, years_ahead, reached, chance) AS (
    SELECT program_id, stage, 0, stage, CAST(1 AS DOUBLE) FROM starts
    UNION ALL
    SELECT walks.program_id, origin, years_ahead + 1, next_stage, sum(chance * share)
    FROM walks
    JOIN chain ON chain.program_id = walks.program_id AND chain.stage = reached
    WHERE years_ahead < 8
    GROUP BY ALL
),
outlooks AS (SELECT *, CAST(unnest(range(1, 9)) AS INTEGER) AS years_ahead FROM starts)
SELECT program_id, stage, years_ahead, move_count, coalesce(chance, 0) AS probability
FROM outlooks
LEFT JOIN (SELECT *, origin AS stage FROM walks WHERE reached = 4)
    USING (program_id, stage, years_ahead)
