WITH days AS (SELECT nameorig, day_start_step, sum(cents) AS sent FROM $outgoing WHERE amount > 0 GROUP BY ALL)
SELECT nameorig AS subject_entity_id, today.day_start_step, today.sent::DOUBLE AS day_amount,
       count(*) AS active_days, sum(earlier.sent)::DOUBLE / 7 AS baseline_amount
FROM days AS today JOIN days AS earlier USING (nameorig)
WHERE today.day_start_step - earlier.day_start_step BETWEEN 24 AND 7 * 24
GROUP BY nameorig, today.day_start_step, today.sent
HAVING active_days >= 3 AND today.sent >= 200000 AND 7 * today.sent >= 5 * sum(earlier.sent)
