SELECT request_id, asked.day_start_step,
       row_number() OVER (PARTITION BY request_id ORDER BY amount DESC NULLS LAST, tx_rowid) AS context_rank,
       tx_rowid, step, type, amount, nameorig, namedest, oldbalanceorg, newbalanceorig
FROM $case_lookup AS asked JOIN $outgoing ON nameorig = subject_entity_id
WHERE status = 'FOUND' AND step BETWEEN asked.day_start_step AND day_end_step
QUALIFY context_rank <= 20
