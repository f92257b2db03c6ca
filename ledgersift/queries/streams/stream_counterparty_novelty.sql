SELECT DISTINCT ON (nameorig, namedest)
       nameorig AS subject_entity_id, namedest, tx_rowid, arrival_step, step, type, amount
FROM $feed_transactions ANTI JOIN $outgoing USING (nameorig, namedest)
WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameorig IS NOT NULL AND namedest IS NOT NULL
ORDER BY arrival_step, tx_rowid
