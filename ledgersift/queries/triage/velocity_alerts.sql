WITH windowed AS (SELECT nameorig AS subject_entity_id, step - step % 12 AS start_step FROM $outgoing),
counted AS (SELECT *, start_step + 11 AS end_step, count(*) AS out_tx_count FROM windowed GROUP BY ALL)
SELECT * FROM counted WHERE out_tx_count >= 6
