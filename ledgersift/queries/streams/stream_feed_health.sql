WITH delivered AS (
    SELECT arrival_step, tx_rowid, arrival_step - step AS delay, count(*) AS times FROM tx_feed GROUP BY ALL
)
SELECT arrival_step, sum(times)::BIGINT AS deliveries, count(*) AS tx_count,
       count(*) FILTER (delay BETWEEN 0 AND 24) AS on_time, count(*) FILTER (delay > 24) AS too_late,
       count(*) FILTER (delay < 0) AS too_early, count(*) FILTER (delay IS NULL) AS no_step, max(delay) AS max_delay
FROM delivered
GROUP BY arrival_step
