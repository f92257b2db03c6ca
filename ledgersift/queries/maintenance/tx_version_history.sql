WITH valid AS (
    SELECT DISTINCT ON (change_id) * FROM tx_corrections WHERE tx_rowid IS NOT NULL AND change_kind IN ('upsert', 'delete')
),
states AS (
    SELECT *, 'original' AS change_kind FROM tx_log SEMI JOIN valid USING (tx_rowid)
    UNION ALL BY NAME
    SELECT * FROM valid WHERE change_kind = 'upsert'
    UNION ALL BY NAME
    SELECT tx_rowid, change_id, change_kind FROM valid WHERE change_kind = 'delete'
),
versions AS (
    SELECT *, row_number() OVER in_order AS version_no, lead(change_id) OVER in_order AS next_change_id
    FROM (WITH tx_log AS (SELECT * FROM states) SELECT * FROM $logged_transactions)
    WINDOW in_order AS (PARTITION BY tx_rowid ORDER BY change_id NULLS FIRST)
)
SELECT v.tx_rowid, v.version_no, v.change_id, v.change_kind, v.next_change_id,
       v.* EXCLUDE (tx_rowid, version_no, change_id, change_kind, next_change_id),
       list_filter([
           if(v.amount IS DISTINCT FROM earlier.amount, 'amount', NULL),
           if(v.isfraud IS DISTINCT FROM earlier.isfraud, 'isfraud', NULL),
           if(v.memo IS DISTINCT FROM earlier.memo, 'memo', NULL),
           if(v.namedest IS DISTINCT FROM earlier.namedest, 'namedest', NULL),
           if(v.nameorig IS DISTINCT FROM earlier.nameorig, 'nameorig', NULL),
           if(v.newbalancedest IS DISTINCT FROM earlier.newbalancedest, 'newbalancedest', NULL),
           if(v.newbalanceorig IS DISTINCT FROM earlier.newbalanceorig, 'newbalanceorig', NULL),
           if(v.oldbalancedest IS DISTINCT FROM earlier.oldbalancedest, 'oldbalancedest', NULL),
           if(v.oldbalanceorg IS DISTINCT FROM earlier.oldbalanceorg, 'oldbalanceorg', NULL),
           if(v.step IS DISTINCT FROM earlier.step, 'step', NULL),
           if(v.type IS DISTINCT FROM earlier.type, 'type', NULL)
       ], lambda name: name IS NOT NULL AND v.version_no > 1) AS changed_columns,
       CASE WHEN v.type IS NULL OR v.type NOT IN ('TRANSFER', 'CASH_OUT') THEN NULL
            WHEN v.oldbalanceorg = 0 AND v.amount > 0 THEN 'IMPOSSIBLE_OLD_BALANCE'
            WHEN v.oldbalanceorg > 0 AND v.amount / v.oldbalanceorg >= 0.9::DOUBLE THEN 'DRAINS_BALANCE'
       END AS reason_code
FROM versions AS v LEFT JOIN versions AS earlier ON earlier.tx_rowid = v.tx_rowid AND earlier.version_no = v.version_no - 1
