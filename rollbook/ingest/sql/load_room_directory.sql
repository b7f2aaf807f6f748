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
keyed AS (
    SELECT *, TRY_CAST(fields[1] AS BIGINT) AS id
    FROM parsed
    WHERE regexp_full_match(fields[1], '[0-9]{1,18}')
),
building_lines AS (
    SELECT id AS building_id, fields[2] AS building
    FROM keyed
    WHERE file_name = 'buildings.csv' AND len(fields) = 2
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
),
room_lines AS (
    SELECT id AS room_id, TRY_CAST(fields[2] AS BIGINT) AS building_id, fields[3] AS room
    FROM keyed
    WHERE file_name = 'rooms.csv' AND len(fields) = 3
      AND (fields[2] IS NULL OR regexp_full_match(fields[2], '[0-9]{1,18}'))
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
)
SELECT room_id, building_id, room, building
FROM room_lines
LEFT JOIN building_lines USING (building_id)
