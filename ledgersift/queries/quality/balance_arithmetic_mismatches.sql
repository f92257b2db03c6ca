WITH checked AS (
    SELECT *, oldbalanceorg::DECIMAL(38, 2) AS old, newbalanceorig::DECIMAL(38, 2) AS new,
           old + if(type = 'CASH_IN', amount, -amount)::DECIMAL(38, 2) AS expected
    FROM transactions
    WHERE type IN ('PAYMENT', 'CASH_OUT', 'CASH_IN', 'TRANSFER', 'DEBIT')
)
SELECT tx_rowid, step, type, nameorig AS subject_entity_id, expected::DOUBLE AS expected_balance,
       (new - expected)::DOUBLE AS difference,
       CASE WHEN old = 0 AND new = 0 THEN 'BOTH_ZERO'
            WHEN new = 0 AND expected < 0 THEN 'STOPPED_AT_ZERO'
            ELSE 'OTHER' END AS mismatch_kind,
       tx_rowid IN (SELECT tx_rowid FROM $balance_signals) AS is_signal
FROM checked
WHERE new <> expected
