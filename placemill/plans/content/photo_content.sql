-- uses: photo_scores
SELECT code, response_id, content, 'PHOTO.S20.P1.C1' AS type, subcate1, subcate2, subcate3,
    coalesce((SELECT map(list(criterion), list(score)) FROM photo_scores s WHERE s.code = a.code),
             MAP {}) AS sub_score,
    token_usage.prompt_tokens AS input_token, token_usage.completion_tokens AS output_token
FROM photo_answers a
JOIN first_accepted_answers USING (response_id)
WHERE code IN (SELECT code FROM brands)
