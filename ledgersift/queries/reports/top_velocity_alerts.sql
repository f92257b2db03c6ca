SELECT row_number() OVER by_count AS list_rank, *
FROM $velocity_alerts
WINDOW by_count AS (ORDER BY out_tx_count DESC, subject_entity_id NULLS LAST, start_step NULLS LAST)
QUALIFY list_rank <= 5
