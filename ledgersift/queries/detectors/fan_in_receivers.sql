WITH per_sender AS (
    SELECT namedest, day_start_step, subject_entity_id, count(*) AS signals, sum(cents) AS sent
    FROM $dated_signals
    WHERE type = 'TRANSFER' AND step IS NOT NULL AND subject_entity_id <> namedest
    GROUP BY ALL
)
SELECT namedest, day_start_step, count(*) AS senders, sum(signals)::BIGINT AS signal_count,
       sum(sent)::DOUBLE AS total_amount, count(day_rank) AS queued_senders,
       first(subject_entity_id ORDER BY sent DESC, subject_entity_id) AS top_sender
FROM per_sender LEFT JOIN $daily_queue USING (subject_entity_id, day_start_step)
GROUP BY ALL
HAVING senders >= 3
