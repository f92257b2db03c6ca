-- How the queue changes when the table named amended takes the place of the log.
WITH old AS $daily_queue,
new AS (WITH transactions AS (SELECT * FROM amended) SELECT * FROM $daily_queue)
SELECT coalesce(old.subject_entity_id, new.subject_entity_id) AS subject_entity_id,
       coalesce(old.day_start_step, new.day_start_step) AS day_start_step,
       CASE WHEN old.day_rank IS NULL THEN 'ENTERED'
            WHEN new.day_rank IS NULL THEN 'LEFT'
            WHEN (old.signal_count, old.impossible_count, old.total_amount)
                 <> (new.signal_count, new.impossible_count, new.total_amount) THEN 'CHANGED'
            WHEN old.day_rank <> new.day_rank THEN 'MOVED' END AS change_type,
       old.day_rank AS old_day_rank, new.day_rank AS new_day_rank,
       old.signal_count AS old_signal_count, new.signal_count AS new_signal_count,
       old.total_amount AS old_total_amount, new.total_amount AS new_total_amount
FROM old FULL JOIN new
    ON old.subject_entity_id IS NOT DISTINCT FROM new.subject_entity_id
    AND old.day_start_step IS NOT DISTINCT FROM new.day_start_step
WHERE change_type IS NOT NULL
