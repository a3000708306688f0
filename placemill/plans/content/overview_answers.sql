-- Every overview answer with its parts and its verdict.
-- uses: category_option_lists
WITH parsed AS (
    SELECT DISTINCT *,
        split_part(answer_text, 'Brand Category:', 1)
            .replace('Overview Page Content:', '').trim({white_space}).replace(chr(10), ' ')
            AS content,
        regexp_extract(answer_text, '(?s)Brand Category:(.*)', 1)
            .ltrim({white_space}).split_part(chr(10), 1).trim({white_space}) AS category,
        split_part(answer_text, 'Brand Advantage:', 2).split_part('Brand Disadvantage:', 1)
            .string_split('####').list_transform(lambda piece: trim(piece, {white_space}))
            .list_filter(lambda piece: piece != '') AS advantages,
        split_part(answer_text, 'Brand Disadvantage:', 2)
            .string_split('####').list_transform(lambda piece: trim(piece, {white_space}))
            .list_filter(lambda piece: piece != '') AS disadvantages
    FROM llm_responses
    WHERE job_name = 'overview'
)
SELECT *,
    CASE
        WHEN coalesce(answer_text, '') = '' THEN 'empty'
        WHEN NOT contains(answer_text, 'Brand Category:')
            OR NOT contains(answer_text, 'Brand Advantage:')
            OR NOT contains(answer_text, 'Brand Disadvantage:') THEN 'missing_label'
        WHEN len(string_split(content, ' ')) <= 100 THEN 'too_short'
        WHEN category NOT IN (SELECT category FROM category_option_lists) THEN 'bad_category'
        WHEN len(advantages) != 2 OR len(disadvantages) != 2 THEN 'bad_pros_cons'
        ELSE 'accepted'
    END AS verdict
FROM parsed
