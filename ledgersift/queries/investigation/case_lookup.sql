WITH stripped AS (
    SELECT request_id,
           regexp_replace(COLUMNS('_text'), '\A[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+\z', '', 'g') AS "\0"
    FROM (SELECT request_id, subject_text, day_text FROM case_requests)
),
asked AS (
    SELECT request_id, subject_text AS subject_entity_id,
           if(regexp_full_match(day_text, '[+-]?[0-9]{1,18}'), try_cast(day_text AS BIGINT), NULL) AS day_start_step
    FROM stripped AS texts (request_id, subject_text, day_text)
)
SELECT request_id,
       CASE WHEN subject_entity_id IS NULL OR day_start_step IS NULL THEN 'INVALID'
            WHEN day_rank IS NULL THEN 'NOT_QUEUED'
            ELSE 'FOUND' END AS status,
       * EXCLUDE (request_id)
FROM asked LEFT JOIN $daily_queue USING (subject_entity_id, day_start_step)
