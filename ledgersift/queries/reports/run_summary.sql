SELECT (SELECT count(*) FROM transactions) AS tx_rows,
       (SELECT count(*) FROM $velocity_alerts) AS velocity_alerts,
       (SELECT count(*) FROM $balance_signals) AS signals,
       (SELECT count(*) FROM $balance_cases) AS cases,
       (SELECT count(*) FROM $daily_queue) AS queued_cases,
       (SELECT count(*) FROM $enriched_queue) AS enriched_cases
