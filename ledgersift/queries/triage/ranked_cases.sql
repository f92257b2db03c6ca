-- All cases with their score and their rank within the day.
SELECT subject_entity_id, start_step AS day_start_step, end_step AS day_end_step,
       signal_count, total_amount, impossible_count, drain_count,
       (total_amount::DECIMAL(38, 2) + 1000 * signal_count + 1000000000 * least(impossible_count, 1))::DOUBLE
           AS priority_score,
       row_number() OVER by_severity AS day_rank
FROM $balance_cases
WINDOW by_severity AS (
    PARTITION BY start_step
    ORDER BY least(impossible_count, 1) DESC, total_amount DESC, signal_count DESC, subject_entity_id NULLS LAST
)
