WITH sizes AS (
    SELECT window_steps, count(*) AS out_tx_count
    FROM (SELECT nameorig, step, unnest([4, 12, 24]) AS window_steps FROM $outgoing)
    GROUP BY window_steps, nameorig, step // window_steps
)
SELECT window_steps, out_tx_count, count(*) AS subject_windows,
       sum(count(*)) OVER (PARTITION BY window_steps ORDER BY out_tx_count DESC)::BIGINT AS windows_at_least
FROM sizes
GROUP BY window_steps, out_tx_count
