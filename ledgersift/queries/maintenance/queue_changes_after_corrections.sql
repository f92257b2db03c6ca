WITH amended AS $merge_tx_corrections
SELECT * FROM $queue_changes
