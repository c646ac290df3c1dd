WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, NULL, item_id::VARCHAR, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS n,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM worded WHERE row_no IS NULL AND len(words) > 0
), onward AS (
    SELECT row_no, first,
           list(word) OVER (PARTITION BY row_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM worded)
    WHERE row_no IS NOT NULL
), passages AS (
    SELECT row_no, first, n, array_to_string(words[:n], ' ') AS phrase
    FROM onward JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT row_no, item_id, unnest(range(first, first + n)) AS place FROM passages JOIN windows USING (phrase, n))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_no) WHERE row_no IS NOT NULL
