WITH transactions AS $feed_transactions
SELECT * FROM $enriched_queue
