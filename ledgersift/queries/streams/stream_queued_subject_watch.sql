SELECT DISTINCT ON (tx_rowid) tx_rowid, subject_entity_id, step, type, amount, namedest,
       day_start_step AS case_day_start_step, day_rank AS case_day_rank, total_amount AS case_total_amount
FROM $feed_transactions JOIN $daily_queue ON nameorig = subject_entity_id
WHERE type IN ('TRANSFER', 'CASH_OUT') AND step - day_end_step BETWEEN 1 AND 168
ORDER BY day_start_step DESC
