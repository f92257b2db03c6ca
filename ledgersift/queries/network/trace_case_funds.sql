WITH RECURSIVE arrivals (subject_entity_id, day_start_step, account_id, hops, arrived) AS (
    SELECT subject_entity_id, day_start_step, namedest, 1, step
    FROM $daily_queue JOIN $dated_signals USING (subject_entity_id, day_start_step)
    WHERE type = 'TRANSFER'
    UNION
    SELECT subject_entity_id, day_start_step, namedest, hops + 1, step
    FROM arrivals JOIN transactions ON nameorig = account_id
    WHERE hops < 4 AND type = 'TRANSFER' AND amount > 0 AND step BETWEEN arrived AND day_start_step + 23 + 24
)
SELECT subject_entity_id, day_start_step, account_id, min(hops) AS hops, min(arrived) AS first_step
FROM arrivals
WHERE account_id <> subject_entity_id
GROUP BY ALL
