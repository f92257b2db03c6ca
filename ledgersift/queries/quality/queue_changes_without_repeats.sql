WITH amended AS (
    SELECT * FROM transactions
    QUALIFY tx_rowid = min(tx_rowid) OVER (
        PARTITION BY step, type, amount, nameorig, namedest, oldbalanceorg, newbalanceorig
    )
)
SELECT * FROM $queue_changes
