WITH named AS (
    SELECT *, list_where(['BALANCE', 'NOVELTY', 'VELOCITY'], [by_balance, by_novelty, by_velocity]) AS rules_fired
    FROM $rule_hits
)
SELECT subject_entity_id, day_start_step, row_number() OVER by_strength AS day_rank,
       rules_fired, balance_score, velocity_tx, novel_amount
FROM named
WINDOW by_strength AS (
    PARTITION BY day_start_step
    ORDER BY len(rules_fired) DESC, balance_score DESC, velocity_tx DESC, novel_amount DESC, subject_entity_id
)
QUALIFY day_rank <= 200
