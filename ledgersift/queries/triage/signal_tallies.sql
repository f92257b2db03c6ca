-- Each subject's signals per day, and whether they make a case.
WITH tallies AS (
    SELECT subject_entity_id, day_start_step AS start_step, day_start_step + 23 AS end_step,
           count(*) AS signal_count, sum(cents)::DOUBLE AS total_amount, max(drain_ratio) AS max_drain_ratio,
           count(*) FILTER (oldbalanceorg = 0) AS impossible_count, count(drain_ratio) AS drain_count
    FROM $dated_signals
    GROUP BY ALL
)
SELECT *, if(total_amount < 200000, impossible_count >= 2, impossible_count >= 1 OR drain_count >= 2) AS is_case
FROM tallies
