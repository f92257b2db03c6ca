SELECT step // 24 * 24 AS day_start_step, count(*) AS tx_rows,
       count(*) - count(*) FILTER (type IN ('PAYMENT', 'CASH_OUT', 'CASH_IN', 'TRANSFER', 'DEBIT')) AS unknown_type,
       count(*) FILTER (is_outgoing) AS out_rows,
       count(*) FILTER (is_outgoing AND coalesce(nameorig, '') = '') AS missing_sender,
       count(*) FILTER (is_outgoing AND amount IS NULL) AS missing_amount,
       count(*) FILTER (is_outgoing AND amount <= 0) AS nonpositive_amount,
       count(*) FILTER (is_outgoing AND oldbalanceorg IS NULL) AS missing_old_balance,
       count(*) FILTER (is_outgoing AND oldbalanceorg < 0) AS negative_old_balance
FROM (SELECT *, type IN ('TRANSFER', 'CASH_OUT') AS is_outgoing FROM transactions)
GROUP BY ALL
