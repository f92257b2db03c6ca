WITH days AS (
    SELECT nameorig AS subject_entity_id, step // 24 * 24 AS day_start_step, count(*) AS tx_count,
           count(*) FILTER (type IN ('TRANSFER', 'CASH_OUT')) AS out_tx_count,
           coalesce(sum(amount::DECIMAL(38, 2)) FILTER (type IN ('TRANSFER', 'CASH_OUT')), 0)::DOUBLE AS out_amount
    FROM transactions
    WHERE step IS NOT NULL AND nameorig IN (SELECT subject_entity_id FROM $case_lookup)
    GROUP BY ALL
)
SELECT days.*, day_rank
FROM days LEFT JOIN $daily_queue USING (subject_entity_id, day_start_step)
