SELECT row_number() OVER by_score AS list_rank, * EXCLUDE (day_end_step, signal_count)
FROM $daily_queue
WINDOW by_score AS (ORDER BY priority_score DESC, subject_entity_id NULLS LAST, day_start_step NULLS LAST)
QUALIFY list_rank <= 5
