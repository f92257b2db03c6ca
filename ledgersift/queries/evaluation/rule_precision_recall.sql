WITH units AS (
    SELECT nameorig AS subject_entity_id, day_start_step, max(isfraud) = 1 AS is_positive
    FROM $outgoing
    WHERE nameorig IS NOT NULL AND step IS NOT NULL AND isfraud IN (0, 1)
    GROUP BY ALL
),
flags (rule_name, subject_entity_id, day_start_step) AS (
    SELECT 'VELOCITY', subject_entity_id, start_step // 24 * 24 FROM $velocity_alerts
    UNION SELECT 'SIGNAL', subject_entity_id, day_start_step FROM $dated_signals
    UNION SELECT 'CASE', subject_entity_id, start_step FROM $balance_cases
    UNION SELECT 'QUEUE', subject_entity_id, day_start_step FROM $daily_queue
),
counts AS (
    SELECT rule_name, count(*) FILTER (is_positive) AS true_pos, count(*) FILTER (NOT is_positive) AS false_pos,
           (SELECT count(*) FROM units WHERE is_positive) AS positives,
           (SELECT count(*) FROM units WHERE NOT is_positive) AS negatives
    FROM (SELECT unnest(['VELOCITY', 'SIGNAL', 'CASE', 'QUEUE']) AS rule_name)
    LEFT JOIN (SELECT * FROM flags JOIN units USING (subject_entity_id, day_start_step)) USING (rule_name)
    GROUP BY rule_name
)
SELECT rule_name, true_pos, false_pos, positives - true_pos AS false_neg, negatives - false_pos AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS rule_precision, true_pos / nullif(positives, 0) AS rule_recall
FROM counts
