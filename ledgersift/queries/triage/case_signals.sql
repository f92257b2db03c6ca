-- Every queued case with each signal that lies within its bounds.
SELECT *
FROM $daily_queue JOIN $balance_signals USING (subject_entity_id)
WHERE step BETWEEN day_start_step AND day_end_step
