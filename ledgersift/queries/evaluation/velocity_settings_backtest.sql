WITH sets AS (SELECT *, velocity_window > 0 AND velocity_min_tx > 0 AS is_valid FROM $completed_settings),
windows AS (
    SELECT setting_id, nameorig, count(*) AS size, size >= velocity_min_tx AS is_alert, bool_or(isfraud = 1) AS is_hit
    FROM sets JOIN transactions ON list_contains(outgoing_types, type)
    WHERE is_valid
    GROUP BY setting_id, velocity_min_tx, nameorig, step // velocity_window
),
counts AS (
    SELECT setting_id, is_valid, count(*) FILTER (is_alert) AS alerts,
           count(DISTINCT nameorig) FILTER (is_alert) AS subjects,
           count(*) FILTER (is_alert AND is_hit) AS fraud_alerts, coalesce(max(size), 0) AS peak_out_tx
    FROM sets LEFT JOIN windows USING (setting_id)
    GROUP BY setting_id, is_valid
)
SELECT * FROM counts WHERE is_valid
UNION ALL BY NAME
SELECT setting_id, is_valid FROM counts WHERE NOT is_valid
