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
)
SELECT * EXCLUDE (line_id) FROM delivered
