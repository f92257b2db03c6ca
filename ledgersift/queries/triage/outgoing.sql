-- Transactions that take money out of the sender's account, with their day and their amount in exact cents.
SELECT *, step // 24 * 24 AS day_start_step, amount::DECIMAL(38, 2) AS cents
FROM transactions
WHERE type IN ('TRANSFER', 'CASH_OUT')
