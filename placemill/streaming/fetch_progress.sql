SELECT
    kind,
    date_trunc('hour', captured_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
    count(*) AS n_captures,
    count(*) FILTER (http_status = 200 AND html IS NOT NULL) AS n_usable,
    count(*) FILTER (http_status = 429) AS n_throttled,
    n_captures - n_usable - n_throttled AS n_other
FROM (SELECT DISTINCT * FROM page_captures)
GROUP BY kind, window_start
