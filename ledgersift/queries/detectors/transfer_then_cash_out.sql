WITH chosen AS (
    SELECT DISTINCT ON (cash.tx_rowid)
           cash.tx_rowid AS cash_tx_rowid, cash.nameorig AS subject_entity_id, cash.step AS cash_step,
           cash.amount AS cash_amount, transfer.tx_rowid AS transfer_tx_rowid, transfer.nameorig AS source_account,
           transfer.step AS transfer_step, transfer.amount AS transfer_amount,
           cash.amount / transfer.amount AS cash_ratio
    FROM transactions AS cash JOIN transactions AS transfer ON transfer.namedest = cash.nameorig
    WHERE cash.type = 'CASH_OUT' AND transfer.type = 'TRANSFER' AND transfer.amount >= 200000
      AND cash.step - transfer.step BETWEEN 0 AND 11
    ORDER BY transfer.step DESC, transfer.tx_rowid DESC
)
SELECT * FROM chosen WHERE cash_ratio >= 0.9::DOUBLE
