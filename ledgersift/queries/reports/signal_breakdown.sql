SELECT reason_code, count(*) AS signal_count, row_number() OVER (ORDER BY count(*) DESC, reason_code) AS list_rank
FROM $balance_signals
GROUP BY reason_code
