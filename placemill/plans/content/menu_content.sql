-- uses: first_accepted_answers
SELECT DISTINCT code, response_id, replace(answer_text, chr(10), '') AS content,
    'MENU.S34.P1.C1' AS type,
    token_usage.prompt_tokens AS input_token, token_usage.completion_tokens AS output_token
FROM llm_responses
JOIN first_accepted_answers USING (response_id)
WHERE job_name = 'menu' AND code IN (SELECT code FROM brand_images WHERE image_type = 'MENU')
