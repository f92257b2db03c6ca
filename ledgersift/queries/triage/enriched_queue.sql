SELECT subject_entity_id, day_start_step, day_end_step, day_rank, priority_score,
       signal_count, total_amount, impossible_count, drain_count,
       COLUMNS(['step', 'type', 'amount', 'namedest', 'reason_code', 'drain_ratio']) AS "evidence_\0",
       -- The explanations that investigators see; under the default rule every case has one of these two.
       if(impossible_count > 0,
          'Outgoing TRANSFER/CASH_OUT when old balance was 0 (balance inconsistency)',
          'Multiple outgoing transactions drained most of the available balance') AS primary_reason_text
FROM $case_signals
QUALIFY row_number() OVER (PARTITION BY subject_entity_id, day_start_step ORDER BY amount DESC, tx_rowid) = 1
