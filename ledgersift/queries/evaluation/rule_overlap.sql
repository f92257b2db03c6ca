WITH fraud AS (
    SELECT DISTINCT nameorig AS subject_entity_id, day_start_step, isfraud FROM $outgoing WHERE isfraud = 1
)
SELECT by_balance, by_velocity, by_novelty, count(*) AS subject_days, count(DISTINCT subject_entity_id) AS subjects,
       count(isfraud) AS fraud_subject_days
FROM $rule_hits LEFT JOIN fraud USING (subject_entity_id, day_start_step)
GROUP BY ALL
