SELECT row_number() OVER (ORDER BY day_start_step DESC, day_rank) AS list_rank,
       subject_entity_id, day_start_step, day_rank, COLUMNS('evidence_(step|type|amount|namedest)'), primary_reason_text
FROM $enriched_queue
QUALIFY list_rank <= 5
