-- uses: faq_records
WITH known AS (
    SELECT DISTINCT code AS known_code FROM brands WHERE length(code) = 36
), codes AS (
    SELECT 'work_list' AS source, code FROM work_list
    UNION ALL SELECT 'brand_reviews', code FROM brand_reviews
    UNION ALL SELECT 'brand_images', code FROM brand_images
    UNION ALL SELECT 'faq_lines', code FROM faq_records
    UNION ALL SELECT 'llm_responses', code FROM llm_responses
)
SELECT
    table_name,
    count(source) AS n_rows,
    count(source) - count(code) AS null_codes,
    count(*) FILTER (length(code) != 36) AS bad_length,
    count(*) FILTER (length(code) = 36 AND known_code IS NULL) AS orphan_rows,
    count(DISTINCT code) FILTER (length(code) = 36 AND known_code IS NULL) AS orphan_codes,
    (SELECT count(*) FROM known) - count(DISTINCT known_code) AS brands_without
FROM unnest(['work_list', 'brand_reviews', 'brand_images', 'faq_lines', 'llm_responses'])
    audited(table_name)
LEFT JOIN codes ON source = table_name
LEFT JOIN known ON known_code = code
GROUP BY table_name
