-- uses: queue_latency
WITH refusals AS (
    SELECT DISTINCT capture_id, captured_at FROM page_captures WHERE http_status = 429
), gaps AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER in_time AS gap
    FROM refusals
    WINDOW in_time AS (ORDER BY captured_at, capture_id)
), periods AS (
    SELECT min(captured_at) AS period_start, max(captured_at) + INTERVAL 30 MINUTE AS period_end,
        count(*) AS n_refusals
    FROM (
        SELECT *, count(*) FILTER (gap > 1800000000) OVER (ORDER BY captured_at, capture_id) AS period
        FROM gaps
    )
    GROUP BY period
), waits AS (
    SELECT DISTINCT row_id, l.code, capture_id IS NOT NULL AS is_fetched, queued_at,
        coalesce(captured_at, queued_at + INTERVAL 24 HOUR) AS waited_until
    FROM queue_latency l
    JOIN work_list USING (row_id)
    LEFT JOIN page_captures USING (capture_id)
)
SELECT row_id, code, is_fetched, period_start, period_end, n_refusals,
    (epoch_us(least(waited_until, period_end)) - epoch_us(greatest(queued_at, period_start)))
        // 1000000 AS overlap_seconds
FROM waits
JOIN periods ON queued_at < period_end AND period_start < waited_until
WHERE queued_at < waited_until
