WITH latest AS (
    SELECT DISTINCT ON (tx_rowid) *
    FROM tx_corrections
    WHERE tx_rowid IS NOT NULL AND change_kind IN ('upsert', 'delete')
    ORDER BY change_id DESC
),
merged AS (
    SELECT * FROM tx_log ANTI JOIN latest USING (tx_rowid)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, change_kind), change_id AS last_change_id FROM latest WHERE change_kind = 'upsert'
)
SELECT * FROM (WITH tx_log AS (SELECT * FROM merged) SELECT * FROM $logged_transactions)
