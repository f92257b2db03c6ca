WITH sent AS (SELECT *, amount >= 180000 AND amount < 200000 AS is_just_short FROM $outgoing),
days AS (SELECT DISTINCT nameorig, day_start_step FROM sent WHERE is_just_short)
SELECT nameorig AS subject_entity_id, days.day_start_step, count(*) AS out_tx_count,
       count(*) FILTER (is_just_short) AS just_short_count,
       sum(cents) FILTER (is_just_short)::DOUBLE AS just_short_amount
FROM days JOIN sent USING (nameorig)
WHERE days.day_start_step - sent.day_start_step BETWEEN 0 AND 2 * 24
GROUP BY nameorig, days.day_start_step
HAVING just_short_count >= 3 AND 2 * just_short_count > out_tx_count
