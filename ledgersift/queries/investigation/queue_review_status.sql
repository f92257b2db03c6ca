WITH found AS (
    SELECT subject_entity_id, day_start_step, request_id, requested_at, investigator
    FROM $case_lookup JOIN case_requests USING (request_id)
    WHERE status = 'FOUND'
)
SELECT subject_entity_id, day_start_step, day_rank, count(request_id) AS request_count,
       count(DISTINCT investigator) AS investigators, min(requested_at) AT TIME ZONE 'UTC' AS first_requested_at,
       first(investigator ORDER BY requested_at, request_id) FILTER (requested_at IS NOT NULL) AS first_investigator
FROM $daily_queue LEFT JOIN found USING (subject_entity_id, day_start_step)
GROUP BY ALL
