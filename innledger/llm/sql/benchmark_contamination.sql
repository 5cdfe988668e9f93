WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[place:place + 9], ' ')
        FOR place IN range(1, greatest(len(words) - 8, 2))
    ]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), placed AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE NOT is_item
), ahead AS (
    SELECT id, place, list(word) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), windows AS (
    SELECT id, place, width, array_to_string(words[1:width], ' ') AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM ahead)
), hits AS (
    SELECT id, count(DISTINCT covered) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS covered
        FROM windows JOIN item_windows USING (width, passage)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
