WITH postings AS (
    SELECT tx_rowid, 'SENDER' AS side, nameorig AS account_id, step,
           oldbalanceorg AS opening_balance, newbalanceorig AS closing
    FROM transactions
    UNION ALL
    SELECT tx_rowid, 'RECEIVER', namedest, step, oldbalancedest, newbalancedest
    FROM transactions WHERE type = 'TRANSFER'
),
linked AS (
    SELECT * EXCLUDE (closing), lag(tx_rowid) OVER in_order AS previous_tx_rowid,
           lag(closing) OVER in_order AS previous_closing
    FROM postings
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_id ORDER BY step, tx_rowid, side DESC)
)
SELECT *, (opening_balance::DECIMAL(38, 2) - previous_closing::DECIMAL(38, 2))::DOUBLE AS difference
FROM linked
WHERE difference <> 0
