WITH firsts AS (
    SELECT DISTINCT ON (nameorig, namedest) tx_rowid, nameorig AS subject_entity_id, namedest, step, type, amount
    FROM $outgoing
    WHERE step IS NOT NULL AND nameorig IS NOT NULL AND namedest IS NOT NULL
    ORDER BY step, tx_rowid
)
SELECT *, rank() OVER (PARTITION BY subject_entity_id ORDER BY step) - 1 AS known_receivers FROM firsts
