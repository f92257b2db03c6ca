-- The subject-days on which the balance, velocity or novelty rule fires.
WITH velocity AS (
    SELECT subject_entity_id, start_step // 24 * 24 AS day_start_step, sum(out_tx_count) AS alerted
    FROM $velocity_alerts GROUP BY ALL
),
novelty AS (
    SELECT subject_entity_id, step // 24 * 24 AS day_start_step, sum(amount::DECIMAL(38, 2)) AS novel
    FROM $counterparty_novelty_signals WHERE amount > 0 GROUP BY ALL
)
SELECT subject_entity_id, day_start_step, coalesce(priority_score, 0) AS balance_score,
       coalesce(alerted, 0)::BIGINT AS velocity_tx, coalesce(novel, 0)::DOUBLE AS novel_amount,
       priority_score IS NOT NULL AS by_balance, alerted IS NOT NULL AS by_velocity,
       novel_amount >= 200000 AS by_novelty
FROM $ranked_cases
FULL JOIN velocity USING (subject_entity_id, day_start_step)
FULL JOIN novelty USING (subject_entity_id, day_start_step)
WHERE subject_entity_id IS NOT NULL AND day_start_step IS NOT NULL AND (by_balance OR by_velocity OR by_novelty)
