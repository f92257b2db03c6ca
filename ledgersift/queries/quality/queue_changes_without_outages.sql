WITH surges AS (SELECT step FROM $signal_rate_drift WHERE is_surge),
amended AS (SELECT * FROM transactions WHERE (oldbalanceorg = 0 AND step IN (SELECT * FROM surges)) IS NOT TRUE)
SELECT * FROM $queue_changes
