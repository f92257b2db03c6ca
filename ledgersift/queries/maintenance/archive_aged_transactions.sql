SELECT transactions.*,
       CASE WHEN step IS NULL OR step >= 384 THEN 'CURRENT'
            WHEN type IN ('TRANSFER', 'CASH_OUT') AND day_rank IS NOT NULL THEN 'HELD'
            ELSE 'ARCHIVED'
       END AS retention_state
FROM transactions
LEFT JOIN $daily_queue ON subject_entity_id IS NOT DISTINCT FROM nameorig AND day_start_step = step // 24 * 24
