WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
words AS (SELECT is_item, id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts),
places AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
),
windows AS (SELECT id::VARCHAR AS item_id, word, ahead AS phrase FROM places WHERE is_item AND (len(ahead) = 10 OR start = 0)),
hits AS (
    SELECT id, item_id, unnest(range(start, start + len(phrase))) AS word
    FROM places JOIN windows USING (word) WHERE NOT is_item AND ahead[1 : len(phrase)] = phrase
),
stretches AS (
    SELECT id, min(word) AS first_word, max(word) + 1 AS end_word
    FROM (SELECT id, word, word - dense_rank() OVER (PARTITION BY id ORDER BY word) AS stretch FROM hits) GROUP BY id, stretch
),
spans AS (SELECT id, string_agg(first_word || ':' || end_word, ',' ORDER BY first_word) AS spans FROM stretches GROUP BY id),
found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit, coalesce(found.n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated,
       coalesce(spans.spans, '') AS removal_spans
FROM texts LEFT JOIN found USING (id) LEFT JOIN spans USING (id) WHERE NOT is_item
