SELECT subject_entity_id, day_start_step, signal_count, total_amount, priority_score, day_rank,
       row_number() OVER (PARTITION BY day_start_step ORDER BY priority_score DESC, day_rank) AS score_rank,
       (day_rank <= 200) <> (score_rank <= 200) AS crosses_cap
FROM $ranked_cases
QUALIFY day_rank <> score_rank AND least(day_rank, score_rank) <= 200
