-- uses: first_accepted_answers
SELECT code, unnest([1, 2]) AS pair_pos, unnest(advantages) AS advantages,
    unnest(disadvantages) AS disadvantages
FROM overview_answers
JOIN first_accepted_answers USING (response_id)
