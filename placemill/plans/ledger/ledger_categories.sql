-- The category of each code's last successful overview.
SELECT record_key AS code, category
FROM job_ledger
WHERE job_name = 'overview' AND outcome = 'success'
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY entry_id DESC) = 1
