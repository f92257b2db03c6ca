SELECT count(*) AS queue_rows, count(DISTINCT day_start_step) AS queue_days FROM $daily_queue
