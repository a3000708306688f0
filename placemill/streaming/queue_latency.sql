SELECT row_id, code, capture_id,
    (epoch_us(captured_at) - epoch_us(queued_at)) // 1000000 AS wait_seconds
FROM work_list
LEFT JOIN page_captures
    ON target_key = code AND kind = 'profile' AND http_status = 200 AND html IS NOT NULL
    AND captured_at BETWEEN queued_at AND queued_at + INTERVAL 24 HOUR
WHERE length(code) = 36 AND queued_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY captured_at, capture_id) = 1
