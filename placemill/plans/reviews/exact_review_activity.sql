-- uses: review_measures, review_dates, ledger_categories
-- The reviewers are counted exactly here, where the job estimates them.
SELECT ['category_month', 'category', 'month', 'all'][grouping(category, review_month) + 1] AS scope,
    category, review_month, count(*) AS n_reviews, avg(rating) AS avg_rating,
    count(DISTINCT contributor_url) AS n_reviewers
FROM (
    SELECT category, rating, contributor_url,
        date_trunc('month', published_at AT TIME ZONE 'UTC')::DATE AS review_month
    FROM brand_reviews
    JOIN review_measures USING (row_id)
    JOIN review_dates USING (row_id)
    LEFT JOIN ledger_categories USING (code)
)
GROUP BY CUBE (category, review_month)
