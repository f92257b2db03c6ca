SELECT grouping(day_start_step) = 1 AS all_days, grouping(type) = 1 AS all_types,
       grouping(reason_code) = 1 AS all_reasons, day_start_step, type, reason_code,
       count(*) AS signal_count, sum(cents)::DOUBLE AS total_amount, count(DISTINCT subject_entity_id) AS subjects
FROM $dated_signals
GROUP BY CUBE (day_start_step, type, reason_code)
HAVING signal_count > 0
