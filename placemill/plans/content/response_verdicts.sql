-- uses: overview_answers, photo_answers
SELECT response_id, code, job_name, verdict FROM overview_answers
UNION
SELECT response_id, code, job_name, verdict FROM photo_answers
UNION
SELECT response_id, code, job_name, if(answer_text IS NULL, 'empty', 'accepted')
FROM llm_responses
WHERE job_name = 'menu'
