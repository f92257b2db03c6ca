WITH paid AS (
    SELECT day_start_step, namedest, subject_entity_id, day_rank, sum(cents) AS cents
    FROM $daily_queue JOIN $dated_signals USING (subject_entity_id, day_start_step)
    GROUP BY ALL
)
SELECT day_start_step, a.subject_entity_id AS subject_a, b.subject_entity_id AS subject_b,
       a.day_rank AS rank_a, b.day_rank AS rank_b, count(*) AS shared_receivers,
       min(namedest) AS first_shared_receiver, sum(a.cents + b.cents)::DOUBLE AS shared_amount
FROM paid AS a JOIN paid AS b USING (day_start_step, namedest)
WHERE a.subject_entity_id < b.subject_entity_id
GROUP BY ALL
