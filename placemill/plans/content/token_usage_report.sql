-- uses: response_verdicts
WITH responses AS (
    SELECT DISTINCT response_id, job_name, verdict,
        (received_at AT TIME ZONE 'UTC')::DATE AS usage_date,
        coalesce(token_usage.prompt_tokens, 0) AS input,
        coalesce(token_usage.completion_tokens, 0) AS output
    FROM llm_responses
    JOIN response_verdicts USING (response_id, job_name)
)
SELECT
    job_name,
    usage_date,
    count(*) AS n_responses,
    count(*) FILTER (verdict = 'accepted') AS n_accepted,
    sum(input)::BIGINT AS input_tokens,
    sum(output)::BIGINT AS output_tokens,
    sum(if(verdict = 'accepted', 0, input + output))::BIGINT AS wasted_tokens
FROM responses
GROUP BY job_name, usage_date
