SELECT DISTINCT
    response_id,
    website,
    CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'FAILED_DUE_TO_UNKNOWN_ERROR'
        WHEN http_status = 200 THEN 'ok'
        WHEN contains(message, 'exceeded the MONTHLY quota') THEN 'FAILED_DUE_TO_CREDITS_EXHAUSTED'
        WHEN contains(message, 'exceeded the rate limit per second for your plan')
            OR contains(message, 'many requests') THEN 'RATE_LIMITED'
        WHEN contains(message, 'You are not subscribed to this API.')
            THEN 'FAILED_DUE_TO_NOT_SUBSCRIBED'
        ELSE 'FAILED_DUE_TO_UNKNOWN_ERROR'
    END AS outcome,
    outcome = 'RATE_LIMITED' AS should_retry
FROM (
    SELECT *, try_cast(body_text AS JSON) AS body, body ->> '$.message' AS message
    FROM contact_responses
)
