WITH largest AS (
    SELECT subject_entity_id, day_start_step
    FROM $case_signals
    QUALIFY rank() OVER (PARTITION BY subject_entity_id, day_start_step ORDER BY amount DESC) = 1
),
ties AS (SELECT *, count(*) AS signals FROM largest GROUP BY ALL),
listed AS (SELECT subject_entity_id, day_start_step, count(*) AS copies FROM $enriched_queue GROUP BY ALL)
SELECT coalesce(sum(copies), 0)::BIGINT AS enriched_rows,
       (SELECT count(*) FROM ties WHERE signals > 1) AS tied_case_days,
       count(*) FILTER (copies > 1) AS duplicate_case_days
FROM listed
