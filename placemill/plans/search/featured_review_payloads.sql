-- Each featured review as JSON.
-- uses: place_payloads
SELECT link, pos::INT AS review_pos, item -> '$[0]' AS review
FROM place_payloads,
    unnest(json_extract(place, '$[175][9][0][0][*]')) WITH ORDINALITY items(item, pos)
