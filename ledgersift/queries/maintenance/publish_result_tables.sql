SELECT 1 AS run_no, * FROM $control_totals
UNION ALL
SELECT 2, * FROM (WITH transactions AS $load_tx_csv SELECT * FROM $control_totals)
