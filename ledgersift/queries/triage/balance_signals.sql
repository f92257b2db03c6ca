WITH reasons AS (
    SELECT *, 'IMPOSSIBLE_OLD_BALANCE' AS reason_code, NULL::DOUBLE AS drain_ratio
    FROM $outgoing WHERE oldbalanceorg = 0 AND amount > 0
    UNION ALL
    SELECT *, 'DRAINS_BALANCE', amount / oldbalanceorg AS share
    FROM $outgoing WHERE oldbalanceorg > 0 AND share >= 0.9::DOUBLE
)
SELECT tx_rowid, step, type, amount, nameorig AS subject_entity_id, namedest, oldbalanceorg, newbalanceorig,
       reason_code, drain_ratio
FROM reasons
