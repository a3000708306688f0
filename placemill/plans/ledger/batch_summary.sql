-- uses: pending_codes, pending_searches
SELECT
    job AS job_name,
    (SELECT count(*) FROM page_job_sources WHERE job_name = job) AS source_rows,
    (SELECT count(DISTINCT record_key) FROM job_ledger
     WHERE job_name = job AND length(record_key) = 36) AS skipped_keys,
    (SELECT count(*) FROM pending_codes WHERE job_name = job) AS pending_rows
FROM unnest(['profile', 'images', 'features', 'reviews', 'faq', 'location']) jobs(job)
UNION ALL
SELECT
    'search',
    (SELECT count(*) FROM searches),
    (SELECT count(DISTINCT record_key) FROM job_ledger WHERE job_name = 'search'),
    (SELECT count(*) FROM pending_searches)
