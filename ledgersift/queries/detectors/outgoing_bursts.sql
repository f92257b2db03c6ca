WITH gaps AS (
    SELECT *, step - lag(step) OVER (PARTITION BY nameorig ORDER BY step) AS gap
    FROM $outgoing
    WHERE nameorig IS NOT NULL AND step IS NOT NULL
),
runs AS (SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY nameorig ORDER BY step) AS run FROM gaps)
SELECT nameorig AS subject_entity_id, min(step) AS first_step, max(step) AS last_step, count(*) AS out_tx_count,
       coalesce(sum(cents), 0)::DOUBLE AS total_amount, count(DISTINCT namedest) AS receivers
FROM runs
GROUP BY nameorig, run
HAVING out_tx_count >= 6
