WITH transactions AS $feed_transactions
SELECT signal.*, arrival_step FROM $balance_signals AS signal JOIN transactions USING (tx_rowid)
