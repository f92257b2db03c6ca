WITH judged AS (
    SELECT day_start_step, day_rank, coalesce(bool_or(isfraud = 1), false) AS is_hit
    FROM $daily_queue JOIN $dated_signals USING (subject_entity_id, day_start_step)
    GROUP BY ALL
)
SELECT day_start_step, top_k, count(*) FILTER (day_rank <= top_k) AS cases,
       count(*) FILTER (day_rank <= top_k AND is_hit) AS hits, hits / nullif(cases, 0) AS hit_rate
FROM (SELECT *, unnest([10, 50, 100, 200]) AS top_k FROM judged)
GROUP BY day_start_step, top_k
