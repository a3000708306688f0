SELECT r.*
FROM (
    SELECT unnest(['overview', 'photo', 'menu']) AS job_name, code, n_rows
    FROM (SELECT code, count(*) AS n_rows FROM brand_reviews GROUP BY code)
) r
ANTI JOIN job_ledger l
    ON l.job_name = r.job_name AND outcome = 'success' AND record_key IS NOT DISTINCT FROM code
