-- uses: search_listings, place_featured_reviews
SELECT search_id, link_pos, review_pos, map_url, review_id, published_at_date,
    replace(review_text, chr(10), ' ') AS reviews_original,
    replace(review_translated_text, chr(10), ' ') AS reviews_translated,
    r.rating, 'REVIEW' AS type
FROM search_listings
JOIN place_featured_reviews r ON r.link = map_url
WHERE review_text IS DISTINCT FROM ''
