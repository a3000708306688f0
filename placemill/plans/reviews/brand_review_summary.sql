-- uses: distinct_reviews, review_measures, review_dates, last_brand_rows
SELECT
    code,
    count(*) AS n_reviews,
    count(*) FILTER (is_local_guide) AS n_guides,
    count(m.rating) AS n_rated,
    avg(m.rating) AS avg_stars,
    max(b.rating) AS listed_rating,
    min(published_at) AS oldest_review,
    max(published_at) AS newest_review
FROM distinct_reviews
JOIN review_measures m USING (row_id)
JOIN review_dates USING (row_id)
LEFT JOIN last_brand_rows b USING (code)
GROUP BY code
