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
layouts (table_name, names, kinds) AS (
    VALUES
    ('departments', ['department_id', 'department_code', 'department_name'],
        ['bigint', 'text', 'text']),
    ('programs', ['program_id', 'department_id', 'program'], ['bigint', 'bigint', 'text']),
    ('subjects', ['subject_id', 'department_id', 'subject', 'subject_name'],
        ['bigint', 'bigint', 'text', 'text']),
    ('terms', ['term_id', 'semester', 'year', 'term_type', 'start_date', 'end_date'],
        ['bigint', 'text', 'int', 'text', 'date', 'date']),
    ('grades', ['grade_id', 'grade', 'quality_point'], ['bigint', 'text', 'double']),
    ('classifications', ['classification_id', 'classification', 'min_credits', 'max_credits'],
        ['bigint', 'text', 'int', 'int'])
),
cells AS (
    SELECT
        line_id, delivery_id, table_name, TRY_CAST(fields[1] AS BIGINT) AS id, names[1] AS key_name,
        unnest(names) AS column_name, unnest(kinds) AS kind, unnest(fields) AS value
    FROM parsed
    JOIN layouts ON file_name = table_name || '.csv' AND len(fields) = len(names)
    WHERE fields[1] IS NOT NULL
),
unfit AS (
    SELECT line_id
    FROM cells
    WHERE value IS NOT NULL AND NOT CASE kind
        WHEN 'bigint' THEN value SIMILAR TO '[0-9]+' AND TRY_CAST(value AS BIGINT) IS NOT NULL
        WHEN 'int' THEN value SIMILAR TO '[0-9]+' AND TRY_CAST(value AS INTEGER) IS NOT NULL
        WHEN 'double' THEN value SIMILAR TO '[0-9]+([.][0-9]+)?'
        WHEN 'date' THEN value SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
            AND value >= '0001' AND TRY_CAST(value AS DATE) IS NOT NULL
        ELSE true
    END
)
SELECT delivery_id, table_name, id, column_name, value
FROM cells
ANTI JOIN unfit USING (line_id)
WHERE column_name <> key_name
