-- uses: pending_codes
SELECT job_name, record_key, if(bool_or(outcome = 'success'), 'success', 'failed') AS status,
    count(*) AS n_entries,
    count(*) FILTER (outcome = 'success') AS n_successes,
    max(entry_id) AS last_entry_id,
    last(category ORDER BY entry_id) FILTER (outcome = 'success') AS category,
    max(logged_at) AS last_logged_at
FROM job_ledger
GROUP BY job_name, record_key
UNION ALL
SELECT job_name, code, 'pending', 0, 0, NULL, NULL, NULL FROM pending_codes
