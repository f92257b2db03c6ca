WITH dated AS (
    SELECT *, step // 24 * 24 AS day_start_step, type IN ('TRANSFER', 'CASH_OUT') AS is_outgoing,
           if(amount > 0, amount, 0)::DECIMAL(38, 2) AS cents,
           tx_rowid IN (SELECT tx_rowid FROM $balance_signals) AS is_signal
    FROM transactions
    WHERE step IS NOT NULL
),
sent AS (
    SELECT nameorig AS account_id, day_start_step, count(*) AS sent, count(*) FILTER (is_outgoing) AS outgoing,
           sum(cents) FILTER (is_outgoing) AS paid_out, count(DISTINCT namedest) FILTER (is_outgoing) AS paid,
           count(*) FILTER (is_signal) AS signals,
           last(newbalanceorig ORDER BY step, tx_rowid) FILTER (newbalanceorig IS NOT NULL) AS closing_balance
    FROM dated WHERE nameorig IS NOT NULL GROUP BY ALL
),
received AS (
    SELECT namedest AS account_id, day_start_step, count(*) AS received,
           sum(cents) FILTER (type = 'TRANSFER') AS paid_in
    FROM dated WHERE namedest IS NOT NULL GROUP BY ALL
)
SELECT account_id, day_start_step, coalesce(sent, 0) AS sent_count, coalesce(received, 0) AS received_count,
       coalesce(outgoing, 0) AS out_count, coalesce(paid_out, 0)::DOUBLE AS out_amount,
       coalesce(paid, 0) AS receivers, coalesce(paid_in, 0)::DOUBLE AS in_amount,
       coalesce(signals, 0) AS signal_count, closing_balance
FROM sent FULL JOIN received USING (account_id, day_start_step)
