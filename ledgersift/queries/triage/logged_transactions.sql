-- The log, with NaN and infinite numbers as nulls.
SELECT * REPLACE (
    if(isfinite(amount), amount, NULL) AS amount,
    if(isfinite(oldbalanceorg), oldbalanceorg, NULL) AS oldbalanceorg,
    if(isfinite(newbalanceorig), newbalanceorig, NULL) AS newbalanceorig,
    if(isfinite(oldbalancedest), oldbalancedest, NULL) AS oldbalancedest,
    if(isfinite(newbalancedest), newbalancedest, NULL) AS newbalancedest
)
FROM tx_log
