WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts),
places AS (
    SELECT doc_id, start, [word, lead(word) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward] AS ahead,
           CASE WHEN ahead = ['under', 'the', 'mit', 'license'] THEN 'mit'
                WHEN ahead = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                WHEN ahead[1 : 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
           END AS label
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY start)
),
found AS (
    SELECT doc_id, count(*) AS n_base, min(start) AS first_word, max(start) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(found.n_base, 0) AS n_base, first_word, last_word,
       coalesce(found.base_labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
