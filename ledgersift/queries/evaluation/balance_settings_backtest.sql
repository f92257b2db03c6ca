WITH sets AS (SELECT *, day_steps > 0 AND top_k > 0 AND drain_ratio > 0 AS is_valid FROM $completed_settings),
tallies AS (
    SELECT setting_id, top_k, nameorig, step // day_steps AS day, count(*) AS signals,
           sum(amount::DECIMAL(38, 2)) AS total, count(*) FILTER (oldbalanceorg = 0) AS from_zero,
           bool_or(isfraud = 1) AS is_hit,
           if(total < min_large_amount, from_zero >= 2, from_zero >= 1 OR signals >= 2) AS is_case
    FROM sets JOIN transactions ON list_contains(outgoing_types, type)
    WHERE is_valid AND if(oldbalanceorg > 0, amount / oldbalanceorg >= drain_ratio, oldbalanceorg = 0 AND amount > 0)
    GROUP BY setting_id, top_k, min_large_amount, nameorig, day
),
ranked AS (
    SELECT *, is_case AND top_k >= row_number() OVER (
               PARTITION BY setting_id, day
               ORDER BY is_case DESC, from_zero > 0 DESC, total DESC, signals DESC, nameorig NULLS LAST
           ) AS is_queued
    FROM tallies
),
counts AS (
    SELECT setting_id, is_valid, coalesce(sum(signals), 0)::BIGINT AS signals, count(*) FILTER (is_case) AS cases,
           count(*) FILTER (is_queued) AS queued_cases, count(*) FILTER (is_queued AND is_hit) AS queued_hits
    FROM sets LEFT JOIN ranked USING (setting_id)
    GROUP BY setting_id, is_valid
)
SELECT * FROM counts WHERE is_valid
UNION ALL BY NAME
SELECT setting_id, is_valid FROM counts WHERE NOT is_valid
