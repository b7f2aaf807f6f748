WITH widths (file_name, width) AS (
    VALUES
    ('buildings.csv', 2), ('rooms.csv', 3), ('departments.csv', 3), ('programs.csv', 3),
    ('grades.csv', 3), ('subjects.csv', 4), ('classifications.csv', 4), ('students.csv', 5),
    ('terms.csv', 6)
),
classed AS (
    SELECT
        delivery_id, file_name, line_no, raw_line,
        CASE
            WHEN line_no <= 1 THEN NULL
            WHEN trim(raw_line, ' ') = '' THEN 'blank'
            WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN 'broken_quoting'
            WHEN len(string_split(regexp_replace(raw_line, '"[^"]*"', '', 'g'), ','))
                IS DISTINCT FROM width THEN 'wrong_width'
            WHEN NOT regexp_matches(raw_line, '^( *[0-9]{1,18} *|" *[0-9]{1,18} *"),') THEN 'bad_id'
            ELSE 'well_formed'
        END AS line_class
    FROM extract_lines
    LEFT JOIN widths USING (file_name)
)
SELECT
    delivery_id, file_name,
    bool_or(line_no = 1 AND starts_with(raw_line, chr(65279))) AS has_bom,
    count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (line_class = 'blank') AS blank,
    count(*) FILTER (line_class = 'broken_quoting') AS broken_quoting,
    count(*) FILTER (line_class = 'wrong_width') AS wrong_width,
    count(*) FILTER (line_class = 'bad_id') AS bad_id,
    count(*) FILTER (line_class = 'well_formed') AS well_formed
FROM classed
GROUP BY delivery_id, file_name
