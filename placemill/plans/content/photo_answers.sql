-- Every photo answer with its parts and its verdict.
-- uses: category_option_lists, ledger_categories
WITH parsed AS (
    SELECT DISTINCT *,
        split_part(answer_text, 'Brand Sub-Category:', 1)
            .replace('Photo Page Content:', '').trim({white_space}).replace(chr(10), ' ')
            AS content,
        split_part(answer_text, 'Brand Sub-Category:', 2).split_part('Brand Criteria Score:', 1)
            .string_split('###').list_transform(lambda piece: trim(piece, {white_space})) AS named,
        split_part(answer_text, 'Brand Criteria Score:', 2)
            .trim({white_space}).string_split('###') AS pieces
    FROM llm_responses
    WHERE job_name = 'photo'
)
SELECT *,
    if(list_contains(subcategories, named[1]), named[1], NULL) AS subcate1,
    if(subcate1 IS NOT NULL AND list_contains(subcategories, named[2]), named[2], NULL) AS subcate2,
    if(subcate2 IS NOT NULL AND list_contains(subcategories, named[3]), named[3], NULL) AS subcate3,
    CASE
        WHEN coalesce(answer_text, '') = '' THEN 'empty'
        WHEN NOT contains(answer_text, 'Brand Sub-Category:')
            OR NOT contains(answer_text, 'Brand Criteria Score:') THEN 'missing_label'
        WHEN len(string_split(content, ' ')) <= 100 THEN 'too_short'
        WHEN coalesce(len(subcategories) * len(criteria), 0) = 0 THEN 'bad_category'
        WHEN len(pieces) % 2 = 1 THEN 'bad_scores'
        WHEN subcate1 IS NULL OR len(named) < 2 OR subcate2 IS NOT NULL AND len(named) < 3
            THEN 'bad_subcategory'
        ELSE 'accepted'
    END AS verdict
FROM parsed
LEFT JOIN ledger_categories USING (code)
LEFT JOIN category_option_lists USING (category)
