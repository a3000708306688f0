SELECT
    search_id,
    if(error IS NULL,
       concat('https://maps.example/maps/search/', replace(url_encode(query_text), '%20', '+'),
              '/@' || replace(geo_coordinates, ' ', ''), ',' || zoom || 'z', '?authuser=0',
              '&hl=' || replace(url_encode(lang), '%20', '+'), '&entry=ttu'),
       NULL) AS url,
    error
FROM (
    SELECT *,
        CASE WHEN query_text IS NULL THEN 'no_query'
             WHEN zoom IS NOT NULL AND geo_coordinates IS NULL THEN 'zoom_without_coordinates'
        END AS error
    FROM searches
)
