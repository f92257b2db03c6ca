WITH dated AS (SELECT * FROM $feed_transactions WHERE step IS NOT NULL),
at_close AS (
    WITH transactions AS (SELECT * FROM dated WHERE arrival_step <= step // 24 * 24 + 23)
    SELECT * FROM $daily_queue
),
at_end AS (WITH transactions AS (SELECT * FROM dated) SELECT * FROM $daily_queue)
SELECT coalesce(at_close.subject_entity_id, at_end.subject_entity_id) AS subject_entity_id, day_start_step,
       at_close.day_rank AS close_rank, at_close.total_amount AS close_total_amount,
       at_end.day_rank AS final_rank, at_end.total_amount AS final_total_amount
FROM (SELECT *, [subject_entity_id] AS subject_or_null FROM at_close) AS at_close
FULL JOIN (SELECT *, [subject_entity_id] AS subject_or_null FROM at_end) AS at_end
    USING (subject_or_null, day_start_step)
