WITH names AS (
    SELECT spelling, count(*) AS mentions
    FROM (SELECT unnest([nameorig, namedest]) AS spelling FROM transactions) GROUP BY spelling
),
stripped AS (
    SELECT *, regexp_replace(spelling, '\A[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+\z', '', 'g') AS unpadded,
           regexp_extract_all(unpadded, '(?s).') AS letters
    FROM names
),
narrowed AS (
    SELECT * REPLACE ([if(c BETWEEN '！' AND '～', chr(ord(c) - ord('！') + ord('!')), c) FOR c IN letters] AS letters)
    FROM stripped
),
variants AS (
    SELECT *, coalesce(array_to_string([if(c BETWEEN 'a' AND 'z', upper(c), c) FOR c IN letters], ''), '') AS account_id
    FROM narrowed
)
SELECT account_id, variants.spelling, variants.mentions, coalesce(names.mentions, 0) AS standard_mentions
FROM variants LEFT JOIN names ON names.spelling = account_id
WHERE variants.spelling <> account_id
