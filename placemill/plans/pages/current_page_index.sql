WITH captures AS (
    SELECT DISTINCT *, http_status = 200 AND html IS NOT NULL AS usable
    FROM page_captures
    WHERE target_key IS NOT NULL
)
SELECT
    kind,
    target_key,
    page_key,
    count(*) AS n_captures,
    count(*) FILTER (usable) AS n_usable,
    last(capture_id ORDER BY captured_at, capture_id) FILTER (usable) AS capture_id,
    max(captured_at) FILTER (usable) AS captured_at,
    last(length(html) ORDER BY captured_at, capture_id) FILTER (usable) AS html_length
FROM captures
GROUP BY kind, target_key, page_key
