SELECT table_name, step // 24 * 24 AS day_start_step, count(*) AS row_count, count(DISTINCT subject) AS subjects,
       coalesce(sum(amount::DECIMAL(38, 2)), 0)::DOUBLE AS amount_sum
FROM (
    SELECT 'transactions' AS table_name, step, nameorig AS subject, amount FROM transactions
    UNION ALL SELECT 'alerts_velocity_out', start_step, subject_entity_id, NULL FROM $velocity_alerts
    UNION ALL SELECT 'signals_balance_anomaly', step, subject_entity_id, amount FROM $balance_signals
    UNION ALL SELECT 'alerts_balance_anomaly', start_step, subject_entity_id, total_amount FROM $balance_cases
    UNION ALL SELECT 'queue_balance_anomaly', day_start_step, subject_entity_id, total_amount FROM $daily_queue
    UNION ALL SELECT 'queue_balance_anomaly_enriched', day_start_step, subject_entity_id, total_amount FROM $enriched_queue
)
GROUP BY ALL
