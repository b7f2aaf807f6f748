WITH texts AS (
    SELECT doc_id,
           regexp_extract(coalesce(text, ''), '^[\x20\x09-\x0D]*') AS indent,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+[\x20\x09-\x0D]*') AS spaced
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest(words) AS word, unnest(spaced) AS spaced_word
    FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS phrase
    FROM words
),
judged AS (
    SELECT * EXCLUDE (phrase),
           place + 19 <= n_words
               AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (WHERE goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT goes), ''))
           AS kept_sha256,
       coalesce(bool_or(goes), false) AS is_cut,
       concat(indent, string_agg(spaced_word, '' ORDER BY place) FILTER (WHERE NOT goes)) AS text
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, indent
