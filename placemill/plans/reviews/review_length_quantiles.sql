-- uses: ledger_categories
WITH lengths AS (
    SELECT coalesce(category, '') AS category, count(*) AS n_reviews,
        list_sort(list(len(string_split(review, ' ')))) AS words
    FROM brand_reviews
    LEFT JOIN ledger_categories USING (code)
    WHERE review != ''
    GROUP BY 1
)
SELECT category, n_reviews, words[-1] AS max_words,
    words[(n_reviews * 50 + 99) // 100] AS p50_words,
    words[(n_reviews * 90 + 99) // 100] AS p90_words,
    words[(n_reviews * 99 + 99) // 100] AS p99_words
FROM lengths
