SELECT code, row_id, orignalname, fulladdress, rating, num_reviews, hour_text,
    count(*) OVER brand AS n_versions, min(scraped_at) OVER brand AS first_scraped_at
FROM brands
WHERE length(code) = 36
WINDOW brand AS (PARTITION BY code)
QUALIFY row_id = max(row_id) OVER brand
