WITH gaps AS (
    SELECT *, day_start_step - lag(day_start_step) OVER (PARTITION BY subject_entity_id ORDER BY day_start_step) AS gap
    FROM $ranked_cases
    WHERE subject_entity_id IS NOT NULL AND day_start_step IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 24) OVER (PARTITION BY subject_entity_id ORDER BY day_start_step) AS episode_no
    FROM gaps
)
SELECT subject_entity_id, min(day_start_step) AS first_day_step, max(day_start_step) AS last_day_step, episode_no,
       count(*) AS case_days, sum(signal_count)::BIGINT AS signal_count,
       sum(total_amount::DECIMAL(38, 2))::DOUBLE AS total_amount, count(*) FILTER (day_rank <= 200) AS queued_days,
       min(day_rank) FILTER (day_rank <= 200) AS best_day_rank
FROM numbered
GROUP BY subject_entity_id, episode_no
