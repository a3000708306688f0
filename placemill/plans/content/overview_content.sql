-- uses: first_accepted_answers
SELECT code, response_id, content, 'HOME.S1.P1.C1' AS type, category,
    token_usage.prompt_tokens AS input_token, token_usage.completion_tokens AS output_token
FROM overview_answers
JOIN first_accepted_answers USING (response_id)
