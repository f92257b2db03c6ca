WITH transactions AS $on_time_transactions
SELECT * FROM $outgoing_bursts
