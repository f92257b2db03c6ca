-- Signals with their day, their amount in exact cents and their label.
SELECT signal.*, day_start_step, cents, isfraud
FROM $balance_signals AS signal JOIN $outgoing USING (tx_rowid)
