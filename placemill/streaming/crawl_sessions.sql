WITH captures AS (
    SELECT DISTINCT capture_id, kind, captured_at, http_status, html IS NOT NULL AS has_html
    FROM page_captures
), gaps AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER in_time AS gap
    FROM captures
    WINDOW in_time AS (PARTITION BY kind ORDER BY captured_at, capture_id)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER in_time AS session
    FROM gaps
    WINDOW in_time AS (PARTITION BY kind ORDER BY captured_at, capture_id)
)
SELECT kind, min(captured_at) AS session_start, max(captured_at) AS session_end,
    count(*) AS n_captures,
    count(*) FILTER (http_status = 200 AND has_html) AS n_usable,
    count(*) FILTER (http_status = 429) AS n_throttled
FROM numbered
GROUP BY kind, session
