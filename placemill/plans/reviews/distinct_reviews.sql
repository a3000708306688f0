-- The first row of each review that has a valid code.
SELECT row_id, code, reviewer, reviewer_url, review, scraped_at
FROM brand_reviews
WHERE length(code) = 36
QUALIFY row_id = min(row_id) OVER (PARTITION BY code, reviewer, reviewer_url, review)
