WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL::VARCHAR AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), places AS (
    SELECT doc_id, item_id, least(len(words), 10) AS width,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM places
), item_windows AS (
    SELECT item_id, width, ahead FROM runs WHERE item_id IS NOT NULL AND len(ahead) = width
), document_windows AS (
    SELECT doc_id, place, sizes.width, ahead[1:sizes.width] AS ahead
    FROM runs, (SELECT DISTINCT width FROM item_windows) sizes
    WHERE item_id IS NULL
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM document_windows JOIN item_windows USING (width, ahead)
)
SELECT d.doc_id,
       d.n_words,
       count(DISTINCT hit) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE item_id IS NULL) d
LEFT JOIN hit_words USING (doc_id)
GROUP BY d.doc_id, d.n_words
