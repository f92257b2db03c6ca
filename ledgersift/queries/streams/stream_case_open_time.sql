WITH transactions AS $feed_transactions,
known AS (
    SELECT subject_entity_id, day_start_step, arrival_step AS opened_step, count(*) OVER so_far AS signal_count,
           count(*) FILTER (drain_ratio IS NULL) OVER so_far AS impossible_count,
           sum(cents) OVER so_far::DOUBLE AS total_amount,
           arrival_step - min(signal.step) OVER so_far AS detection_delay
    FROM $dated_signals AS signal JOIN transactions USING (tx_rowid)
    WHERE subject_entity_id IS NOT NULL AND day_start_step IS NOT NULL
    WINDOW so_far AS (PARTITION BY subject_entity_id, day_start_step ORDER BY arrival_step)
)
SELECT DISTINCT ON (subject_entity_id, day_start_step) *
FROM known
WHERE if(total_amount < 200000, impossible_count >= 2, impossible_count >= 1 OR signal_count >= 2)
ORDER BY opened_step
