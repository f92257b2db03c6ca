WITH added AS (SELECT * FROM $feed_transactions ANTI JOIN tx_log USING (tx_rowid)),
transactions AS (SELECT * FROM $logged_transactions UNION ALL BY NAME SELECT * FROM added),
refreshed AS (SELECT day_start_step FROM $dated_signals SEMI JOIN added USING (tx_rowid) WHERE step IS NOT NULL)
SELECT *, day_start_step IN (SELECT * FROM refreshed) AS day_refreshed
FROM $enriched_queue
