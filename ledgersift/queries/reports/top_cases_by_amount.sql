SELECT row_number() OVER (ORDER BY total_amount DESC, subject_entity_id NULLS LAST, start_step NULLS LAST) AS list_rank,
       * EXCLUDE (max_drain_ratio)
FROM $balance_cases
QUALIFY list_rank <= 5
