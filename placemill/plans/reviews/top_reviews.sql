-- uses: review_measures, review_dates
WITH ranked AS (
    SELECT code, row_id, rating, published_at,
        row_number() OVER (brand ORDER BY row_id) AS most_relevant,
        row_number() OVER (brand ORDER BY published_at DESC NULLS LAST, row_id) AS newest,
        row_number() OVER (brand ORDER BY rating DESC NULLS LAST, row_id) AS highest_rating,
        row_number() OVER (brand ORDER BY rating NULLS LAST, row_id) AS lowest_rating
    FROM brand_reviews
    JOIN review_measures USING (row_id)
    JOIN review_dates USING (row_id)
    WHERE code IS NOT NULL
    WINDOW brand AS (PARTITION BY code)
)
SELECT sort_by, code, review_rank::INT AS review_rank, row_id, rating, published_at
FROM ranked
UNPIVOT (review_rank FOR sort_by IN (most_relevant, newest, highest_rating, lowest_rating))
WHERE review_rank <= 100
