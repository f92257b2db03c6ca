WITH reached AS (
    SELECT tx_rowid, reason_code, day_rank
    FROM $dated_signals AS signal LEFT JOIN $ranked_cases AS ranked
        ON signal.subject_entity_id IS NOT DISTINCT FROM ranked.subject_entity_id
        AND signal.day_start_step IS NOT DISTINCT FROM ranked.day_start_step
)
SELECT tx_rowid, nameorig AS subject_entity_id, step, amount,
       CASE WHEN day_rank <= 200 THEN 'QUEUED'
            WHEN day_rank > 200 THEN 'OVER_CAP'
            WHEN reason_code IS NOT NULL THEN 'NO_CASE'
            WHEN type IN ('TRANSFER', 'CASH_OUT') THEN 'NO_SIGNAL'
            ELSE 'NOT_OUTGOING' END AS stage,
       day_rank
FROM transactions LEFT JOIN reached USING (tx_rowid)
WHERE isfraud = 1
