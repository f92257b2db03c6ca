-- The parameter sets with the defaults in place of missing values.
SELECT setting_id, coalesce(outgoing_types, ['TRANSFER', 'CASH_OUT']) AS outgoing_types,
       coalesce(velocity_window, 12) AS velocity_window, coalesce(velocity_min_tx, 6) AS velocity_min_tx,
       if(isfinite(drain_ratio), drain_ratio, 0.9) AS drain_ratio,
       if(isfinite(min_large_amount), min_large_amount, 200000) AS min_large_amount,
       coalesce(day_steps, 24) AS day_steps, coalesce(top_k, 200) AS top_k
FROM rule_settings
