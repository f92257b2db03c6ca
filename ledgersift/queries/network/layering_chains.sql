WITH RECURSIVE transfers AS (
    SELECT * FROM transactions WHERE type = 'TRANSFER' AND amount > 0 AND nameorig <> namedest
),
links AS (
    SELECT DISTINCT ON (onward.tx_rowid) onward.tx_rowid, received.tx_rowid AS parent
    FROM transfers AS received JOIN transfers AS onward ON onward.nameorig = received.namedest
    WHERE onward.step - received.step BETWEEN 0 AND 23 AND (received.step, received.tx_rowid) < (onward.step, onward.tx_rowid)
      AND round(onward.amount / received.amount, 12) BETWEEN 0.9::DOUBLE AND 1
    ORDER BY received.step DESC, received.tx_rowid
),
walked AS (
    SELECT tx_rowid, tx_rowid AS root, 1::BIGINT AS hop FROM transfers ANTI JOIN links USING (tx_rowid)
    UNION ALL
    SELECT links.tx_rowid, root, hop + 1 FROM walked JOIN links ON parent = walked.tx_rowid
),
chains AS (
    SELECT root, max(hop) AS hops, count(*) AS transfer_count, last(tx_rowid ORDER BY hop, tx_rowid) AS tip
    FROM walked GROUP BY root HAVING hops >= 3
)
SELECT root AS first_tx_rowid, head.nameorig AS origin_account, head.step AS first_step, head.amount AS first_amount,
       hops, transfer_count,
       tip AS last_tx_rowid, tail.namedest AS end_account, tail.step AS last_step, tail.amount AS last_amount
FROM chains JOIN transfers AS head ON head.tx_rowid = root JOIN transfers AS tail ON tail.tx_rowid = tip
