-- For each job and reviewed code without content, its first accepted answer.
-- uses: response_verdicts
SELECT min(response_id) AS response_id
FROM response_verdicts v
SEMI JOIN brand_reviews r ON r.code = v.code AND review != ''
ANTI JOIN job_ledger l ON record_key = v.code AND l.job_name = v.job_name AND outcome = 'success'
WHERE verdict = 'accepted'
GROUP BY v.job_name, v.code
