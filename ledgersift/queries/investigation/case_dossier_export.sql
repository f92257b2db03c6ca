WITH evidence AS (
    SELECT subject_entity_id, day_start_step,
           list(struct_pack(tx_rowid, step, type, amount, namedest, oldbalanceorg, newbalanceorig, reason_code,
                            drain_ratio) ORDER BY oldbalanceorg > 0, amount DESC, tx_rowid) AS all_signals
    FROM $case_signals
    GROUP BY ALL
),
context AS (
    SELECT subject_entity_id, queued.day_start_step,
           list(struct_pack(tx_rowid, step, type, amount, namedest, oldbalanceorg, newbalanceorig)
                ORDER BY amount DESC NULLS LAST, tx_rowid) AS all_outgoing
    FROM $daily_queue AS queued JOIN $outgoing ON nameorig = subject_entity_id
    WHERE step BETWEEN queued.day_start_step AND day_end_step
    GROUP BY ALL
)
SELECT subject_entity_id, day_start_step, day_rank, priority_score, total_amount, primary_reason_text,
       all_signals[:30] AS evidence, all_outgoing[:20] AS context,
       len(all_signals) > 30 AS evidence_cut, len(all_outgoing) > 20 AS context_cut
FROM $enriched_queue
JOIN evidence USING (subject_entity_id, day_start_step)
JOIN context USING (subject_entity_id, day_start_step)
