SELECT count(*) AS n_codes, round_even(avg(n), 0)::BIGINT AS avg_reviews,
    max(n) AS max_reviews, min(n) AS min_reviews
FROM (SELECT count(review) AS n FROM brand_reviews WHERE code IS NOT NULL GROUP BY code)
