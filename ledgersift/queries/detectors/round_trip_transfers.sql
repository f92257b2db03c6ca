WITH transfers AS (SELECT * FROM transactions WHERE type = 'TRANSFER' AND amount > 0 AND nameorig <> namedest),
trips AS (
    SELECT DISTINCT ON (back.tx_rowid)
           sent.nameorig AS subject_entity_id, sent.namedest AS via_account,
           sent.tx_rowid AS out_tx_rowid, sent.step AS out_step, sent.amount AS out_amount,
           back.tx_rowid AS back_tx_rowid, back.step AS back_step, back.amount AS back_amount,
           back.amount / sent.amount AS returned_share
    FROM transfers AS sent JOIN transfers AS back ON back.nameorig = sent.namedest AND back.namedest = sent.nameorig
    WHERE back.step - sent.step BETWEEN 0 AND 7 * 24 AND (sent.step, sent.tx_rowid) < (back.step, back.tx_rowid)
      AND round(returned_share, 12) BETWEEN 0.9::DOUBLE AND 1.1::DOUBLE
    ORDER BY sent.step DESC, sent.tx_rowid
)
SELECT * FROM trips
