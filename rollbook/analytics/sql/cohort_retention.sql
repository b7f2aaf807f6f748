WITH attendance AS (
    SELECT DISTINCT
        student_id, program_id, year, min(year) OVER (PARTITION BY student_id) AS entry_year
    FROM enrollments
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN students USING (student_id)
    JOIN programs USING (program_id)
    WHERE year IS NOT NULL
),
years AS (SELECT DISTINCT year FROM attendance)
SELECT
    program_id, entry_year, years.year,
    count(DISTINCT student_id) AS cohort_size,
    count(*) FILTER (attendance.year = years.year) AS enrolled_count,
    100 * enrolled_count / cohort_size AS retention_percent
FROM attendance
JOIN years ON years.year >= entry_year
GROUP BY program_id, entry_year, years.year
