SELECT
    program_id,
    count(*) AS student_count,
    100 * count(*) / sum(count(*)) OVER () AS percent_of_all,
    count(*) OVER () AS program_count
FROM students
JOIN programs USING (program_id)
GROUP BY program_id
