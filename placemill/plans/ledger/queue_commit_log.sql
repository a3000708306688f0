WITH dated AS (
    SELECT *, date_trunc('month', queued_at AT TIME ZONE 'UTC')::DATE AS queued_month FROM work_list
), judged AS (
    SELECT queued_month, CASE
        WHEN length(code) IS DISTINCT FROM 36 THEN 'invalid'
        WHEN code IN (SELECT record_key FROM job_ledger WHERE job_name = 'profile') THEN 'finished'
        WHEN row_number() OVER (PARTITION BY code ORDER BY queued_month NULLS LAST, row_id) > 1
            THEN 'repeated'
        ELSE 'written' END AS fate
    FROM dated
)
SELECT (row_number() OVER in_order)::INT AS commit_no, queued_month, count(*) AS rows_read,
    count(*) FILTER (fate = 'invalid') AS skipped_invalid,
    count(*) FILTER (fate = 'finished') AS skipped_finished,
    count(*) FILTER (fate = 'repeated') AS skipped_repeated,
    count(*) FILTER (fate = 'written') AS rows_written,
    (sum(rows_written) OVER in_order)::BIGINT AS queue_rows
FROM judged
GROUP BY queued_month
WINDOW in_order AS (ORDER BY queued_month NULLS LAST)
