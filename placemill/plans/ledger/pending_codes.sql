-- uses: page_job_sources
SELECT s.*
FROM page_job_sources s
ANTI JOIN job_ledger l ON l.job_name = s.job_name AND l.record_key = s.code
QUALIFY row_number() OVER (PARTITION BY s.job_name, code ORDER BY row_id) = 1
