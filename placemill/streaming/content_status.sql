-- uses: response_verdicts
SELECT job_name, code, accepted_id, count(*) AS n_responses,
    count(*) FILTER (accepted_id IS NULL OR response_id <= accepted_id) AS n_tries,
    accepted_id IS NULL AS needs_retry
FROM (
    SELECT *,
        min(response_id) FILTER (verdict = 'accepted') OVER (PARTITION BY job_name, code)
            AS accepted_id
    FROM response_verdicts
    WHERE code IS NOT NULL
)
GROUP BY job_name, code, accepted_id
