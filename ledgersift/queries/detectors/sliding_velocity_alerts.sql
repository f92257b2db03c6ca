WITH sliding AS (
    SELECT DISTINCT nameorig AS subject_entity_id, step AS end_step, step - 11 AS start_step,
           count(*) OVER (PARTITION BY nameorig ORDER BY step RANGE 11 PRECEDING) AS out_tx_count
    FROM $outgoing
    WHERE nameorig IS NOT NULL AND step IS NOT NULL
)
SELECT *, EXISTS (
           SELECT 1 FROM $velocity_alerts AS fixed
           WHERE fixed.subject_entity_id = sliding.subject_entity_id
             AND sliding.end_step BETWEEN fixed.start_step AND fixed.end_step
       ) AS in_fixed_alert
FROM sliding
WHERE out_tx_count >= 6
