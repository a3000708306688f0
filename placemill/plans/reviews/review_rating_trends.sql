-- uses: distinct_reviews, review_measures, review_dates
SELECT row_id, code, published_at, rating,
    rating - lag(rating) OVER in_order AS rating_change,
    lead(published_at) OVER in_order AS next_published_at,
    count(*) OVER recent AS n_reviews_30d,
    avg(rating) OVER recent AS avg_rating_30d
FROM distinct_reviews
JOIN review_measures USING (row_id)
JOIN review_dates USING (row_id)
WHERE published_at IS NOT NULL
WINDOW in_order AS (PARTITION BY code ORDER BY published_at, row_id),
    recent AS (
        PARTITION BY code ORDER BY epoch_us(published_at)
        RANGE BETWEEN 720 * 3600000000 PRECEDING AND CURRENT ROW
    )
