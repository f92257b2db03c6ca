SELECT request_id, subject_entity_id, day_start_step,
       row_number() OVER (PARTITION BY request_id ORDER BY oldbalanceorg > 0, amount DESC, tx_rowid) AS evidence_rank,
       signal.* EXCLUDE (subject_entity_id)
FROM $case_lookup JOIN $balance_signals AS signal USING (subject_entity_id)
WHERE status = 'FOUND' AND step BETWEEN day_start_step AND day_end_step
QUALIFY evidence_rank <= 30
