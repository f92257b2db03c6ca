SELECT min(tx_rowid) AS first_tx_rowid, max(tx_rowid) AS last_tx_rowid, count(*) AS copies,
       step, type, amount, nameorig, namedest,
       bool_or(tx_rowid IN (SELECT tx_rowid FROM $balance_signals)) AS is_signal
FROM transactions
GROUP BY step, type, amount, nameorig, namedest, oldbalanceorg, newbalanceorig
HAVING copies > 1
