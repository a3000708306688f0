-- uses: place_addresses
SELECT
    link,
    if(is_built,
       format('https://search.example/local/reviews?placeid={}&q={}&authuser=0&hl={}&gl={}',
              coalesce(place_id, 'None'),
              coalesce(nullif(regexp_extract(link, 'maps/place/([^/]+)', 1), ''), 'None'),
              coalesce(nullif(regexp_extract(link, '[?&]hl=([^&]+)', 1), ''), 'en'),
              coalesce(country_code, 'None')),
       regexp_replace(split_part(place ->> '$[4][3][0]', '&opi', 1), '^/url\?q=', '')
    ) AS reviews_link,
    is_built
FROM (
    SELECT *, json_type(place, '$[4][3][0]') IS DISTINCT FROM 'VARCHAR' AS is_built
    FROM place_payloads
)
JOIN place_addresses USING (link)
