-- uses: contact_response_classes
WITH deciding AS (
    SELECT c.website, outcome, response_id,
        if(outcome = 'ok', body_text, NULL)::JSON AS body, nullif(outcome, 'ok') AS error
    FROM contact_response_classes c
    JOIN contact_responses USING (response_id)
    WHERE c.website IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY c.website
        ORDER BY if(outcome = 'ok', response_id, NULL) NULLS LAST, response_id DESC)
)
SELECT
    website,
    outcome,
    response_id,
    if(error IS NULL, (body -> 'emails')::VARCHAR[], [error]) AS emails,
    if(error IS NULL, (body -> 'phones')::VARCHAR[], [error]) AS phones,
    coalesce(error, body ->> 'linkedin') AS linkedin,
    coalesce(error, body ->> 'twitter') AS twitter,
    coalesce(error, body ->> 'facebook') AS facebook,
    coalesce(error, body ->> 'youtube') AS youtube,
    coalesce(error, body ->> 'instagram') AS instagram,
    body ->> 'pinterest' AS pinterest,
    coalesce(error, body ->> 'github') AS github,
    coalesce(error, body ->> 'snapchat') AS snapchat,
    coalesce(error, body ->> 'tiktok') AS tiktok
FROM deciding
