WITH parsed AS (
    SELECT
        line_id, delivery_id, file_name,
        [
            nullif(nullif(trim(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ' '), ''), 'NULL')
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM extract_lines
    WHERE line_no > 1 AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
),
delivered AS (
    SELECT
        line_id, delivery_id, TRY_CAST(fields[1] AS BIGINT) AS student_id,
        fields[2] AS first_name, fields[4] AS middle_name, fields[3] AS last_name,
        fields[5] AS campus_id
    FROM parsed
    WHERE file_name = 'students.csv' AND len(fields) = 5
      AND regexp_full_match(fields[1], '[0-9]{1,18}')
),
winners AS (SELECT * FROM delivered QUALIFY line_id = max(line_id) OVER (PARTITION BY student_id))
SELECT *, 'unchanged' AS action FROM students ANTI JOIN winners USING (student_id)
UNION ALL
SELECT
    w.student_id, w.first_name, w.middle_name, w.last_name, w.campus_id, student_level, program_id,
    CASE
        WHEN s.student_id IS NULL THEN 'inserted'
        WHEN [w.first_name, w.middle_name, w.last_name, w.campus_id]
            IS DISTINCT FROM [s.first_name, s.middle_name, s.last_name, s.campus_id] THEN 'updated'
        ELSE 'unchanged'
    END
FROM winners w
LEFT JOIN students s ON s.student_id = w.student_id
