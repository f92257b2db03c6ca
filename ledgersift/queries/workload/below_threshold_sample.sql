SELECT subject_entity_id, start_step AS day_start_step,
       row_number() OVER (PARTITION BY start_step ORDER BY sha256(subject_entity_id || '|' || start_step))
           AS sample_rank,
       signal_count, total_amount, count(*) OVER (PARTITION BY start_step) AS day_population,
       day_population / least(day_population, 20) AS sample_weight
FROM $signal_tallies
WHERE subject_entity_id IS NOT NULL AND start_step IS NOT NULL AND NOT is_case
QUALIFY sample_rank <= 20
