WITH flagged AS (
    SELECT subject_entity_id, count(*) AS signal_count, count(DISTINCT day_start_step) AS signal_days
    FROM $dated_signals
    WHERE step IS NOT NULL AND subject_entity_id IS NOT NULL
    GROUP BY ALL
),
with_balance AS (
    SELECT nameorig AS subject_entity_id FROM transactions
    WHERE step IS NOT NULL AND (oldbalanceorg <> 0 OR newbalanceorig <> 0)
),
queued AS (SELECT subject_entity_id, day_rank FROM $daily_queue WHERE day_start_step IS NOT NULL)
SELECT flagged.*, count(day_rank) AS queued_days, min(day_rank) AS best_day_rank
FROM flagged ANTI JOIN with_balance USING (subject_entity_id) LEFT JOIN queued USING (subject_entity_id)
WHERE signal_days >= 3
GROUP BY ALL
