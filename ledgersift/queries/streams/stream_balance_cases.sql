WITH transactions AS $on_time_transactions,
arrivals AS (SELECT signal.*, arrival_step FROM $dated_signals AS signal JOIN transactions USING (tx_rowid))
SELECT cases.*, max(arrival_step) AS last_arrival_step
FROM $balance_cases AS cases JOIN arrivals
    ON cases.subject_entity_id IS NOT DISTINCT FROM arrivals.subject_entity_id AND start_step = day_start_step
GROUP BY ALL
