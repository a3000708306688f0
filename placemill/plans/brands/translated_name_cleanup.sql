WITH latin AS (
    SELECT row_id,
        replace(englishname, regexp_replace(englishname, '[^\p{So}\p{Lo}]', '', 'g'), '')
            .regexp_replace('[' || {white_space} || ']{2,}', ' ', 'g')
            .trim({white_space}) AS latin_name,
        regexp_extract_all(translate(latin_name, '()', ''), '[^' || {white_space} || ']+') AS words
    FROM brands
    WHERE englishname IS NOT NULL
)
SELECT row_id, latin_name,
    coalesce(array_to_string(
        list_filter(words, lambda word, pos: list_position(words, word) = pos), ' '), ''
    ) AS clean_name
FROM latin
