WITH active AS (SELECT DISTINCT nameorig, step // 24 * 24 AS day_start_step FROM transactions),
large AS (
    SELECT nameorig, day_start_step, count(*) AS out_tx_count, sum(cents) AS out_amount
    FROM $outgoing WHERE amount > 0 GROUP BY nameorig, day_start_step HAVING out_amount >= 200000
)
SELECT nameorig AS subject_entity_id, large.day_start_step, out_tx_count, out_amount::DOUBLE AS out_amount,
       (large.day_start_step - max(active.day_start_step)) // 24 - 1 AS idle_days
FROM large JOIN active USING (nameorig)
WHERE active.day_start_step < large.day_start_step
GROUP BY nameorig, large.day_start_step, out_tx_count, out_amount
HAVING idle_days >= 14
