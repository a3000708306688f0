SELECT code, array_to_string(words[:500], ' ') AS content, n_reviews, len(words) AS n_words
FROM (
    SELECT code, count(*) AS n_reviews,
        string_split(string_agg(review, ' ' ORDER BY row_id), ' ') AS words
    FROM brand_reviews
    WHERE code IS NOT NULL AND review != ''
    GROUP BY code
)
