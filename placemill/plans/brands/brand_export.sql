WITH parsed AS (
    SELECT *,
        string_split(regexp_replace(phone, '[\x{E000}-\x{F8FF}\n]', '', 'g'), ' ') AS pieces,
        regexp_extract(map_url, '(?s)3d(-?\d+\.\d+).*?4d(-?\d+\.\d+)', ['x', 'y']) AS place,
        regexp_extract(map_url, '@(-?\d+\.\d+),(-?\d+\.\d+)', ['x', 'y']) AS centre
    FROM brands
)
SELECT row_id, code, orignalname, englishname, fulladdress, price_levels,
    if(len(pieces) = 1, '',
       trim(replace(array_to_string(pieces[2:], ''), '-', ''), {white_space})) AS phone,
    if(pieces = [''], NULL, replace(pieces[1], '+', '')) AS phone_code,
    rating, num_reviews,
    coalesce(nullif(place.x, ''), centre.x, '') AS ordinatex,
    coalesce(nullif(place.y, ''), centre.y, '') AS ordinatey,
    nullif(regexp_extract(emble, 'src="([^"]+)"', 1), '') AS emble,
    map_url, about_status, num_image, place_id, '' AS yelp_link
FROM parsed
