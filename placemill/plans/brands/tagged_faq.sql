-- uses: faq_records
WITH cleaned AS (
    SELECT line_id, code,
        [regexp_replace(
            CASE WHEN text IS NULL OR text = 'And' THEN ''
                 WHEN contains(text, '(Translated by Maps)')
                     THEN replace(split_part(text, '(Original)', 1), '(Translated by Maps) ', '')
                 ELSE text
            END, '[\r\n\t]', '', 'g') FOR text IN [question, answer]] AS texts,
        row_number() OVER (PARTITION BY code ORDER BY line_id) AS number
    FROM faq_records
    WHERE length(code) = 36
), tagged AS (
    SELECT *,
        'Q' || max(number) OVER (PARTITION BY code, texts[1]) AS tag,
        row_number() OVER (PARTITION BY code, texts[1] ORDER BY line_id) AS answer_no
    FROM cleaned
)
SELECT line_id, code, 'Question' AS type, tag AS section, '' AS likes, texts[1] AS content
FROM tagged
UNION ALL
SELECT line_id, code, 'Answer', tag || '.A' || answer_no, '', texts[2] FROM tagged
