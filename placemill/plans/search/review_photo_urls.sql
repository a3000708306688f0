-- uses: place_featured_reviews
WITH photos AS (
    SELECT link, review_pos, pos::INT AS photo_pos,
        if(json_type(photo, '$[1][6][0]') = 'VARCHAR', photo ->> '$[1][6][0]', NULL) AS url
    FROM featured_review_payloads,
        unnest(json_extract(review, '$[2][2][*]')) WITH ORDINALITY items(photo, pos)
)
SELECT link, review_pos, photo_pos, review_id,
    if(regexp_matches(url, '^(\w+:)?//[^/?#]*usercontent\.'),
       format('https://img.example/p/{}=s1024', split_part(
           split_part(regexp_extract(url, '//[^/?#]*([^?#]*)', 1), '/', -1), '=', 1)),
       nullif(url, '')) AS photo_url
FROM photos
JOIN place_featured_reviews USING (link, review_pos)
