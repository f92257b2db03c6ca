WITH transactions AS $load_tx_csv
SELECT * FROM $enriched_queue
