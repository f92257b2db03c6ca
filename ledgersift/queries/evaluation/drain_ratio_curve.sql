WITH ratios AS (
    SELECT amount / oldbalanceorg AS ratio, isfraud FROM $outgoing WHERE amount IS NOT NULL AND oldbalanceorg > 0
)
SELECT pct::INTEGER AS threshold_pct, count(ratio) AS signals, count(*) FILTER (isfraud = 1) AS fraud_signals,
       count(*) FILTER (isfraud = 0) AS clean_signals,
       fraud_signals / (SELECT nullif(count(*), 0) FROM ratios WHERE isfraud = 1) AS fraud_recall
FROM generate_series(50, 100) AS thresholds (pct) LEFT JOIN ratios ON ratio >= pct / 100
GROUP BY pct
