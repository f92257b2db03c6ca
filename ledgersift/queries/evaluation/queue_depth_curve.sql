WITH judged AS (
    SELECT day_rank, coalesce(bool_or(isfraud = 1), false) AS is_hit
    FROM $ranked_cases AS ranked JOIN $dated_signals AS signal
        ON signal.subject_entity_id IS NOT DISTINCT FROM ranked.subject_entity_id
        AND signal.day_start_step IS NOT DISTINCT FROM ranked.day_start_step
    GROUP BY ranked.day_start_step, day_rank
),
depths AS (SELECT 25::BIGINT << n AS top_k, if(n = 0, 0, top_k // 2) AS previous FROM range(40) AS doublings (n))
SELECT top_k, count(*) AS queued_cases, count(*) FILTER (is_hit) AS queued_hits,
       count(*) FILTER (is_hit AND day_rank > previous) / count(*) FILTER (day_rank > previous) AS added_hit_rate,
       queued_hits / (SELECT nullif(count(*), 0) FROM judged WHERE is_hit) AS case_recall
FROM depths JOIN judged ON day_rank <= top_k
GROUP BY top_k, previous
HAVING max(day_rank) > previous
