-- uses: clean_lists
SELECT
    category,
    coalesce(list(term ORDER BY term_pos) FILTER (list_name = 'subcategory'), []) AS subcategories,
    coalesce(list(term ORDER BY term_pos) FILTER (list_name = 'criterion'), []) AS criteria
FROM (SELECT DISTINCT term AS category FROM clean_lists WHERE list_name = 'category')
LEFT JOIN clean_lists ON parent_term = category
GROUP BY category
