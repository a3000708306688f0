SELECT search_id, query_text
FROM searches
ANTI JOIN job_ledger ON job_name = 'search' AND record_key = query_text
