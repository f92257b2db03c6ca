WITH transactions AS $merge_tx_corrections
SELECT * FROM $balance_cases
