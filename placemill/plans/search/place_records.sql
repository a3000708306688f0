-- uses: place_payloads
WITH typed AS (
    SELECT *,
        [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN json_extract(
            place, ['$[78]', '$[11]', '$[7][0]', '$[39]', '$[37][0][0][17][0]'])] AS texts,
        if(json_type(place, '$[13]') = 'ARRAY',
           [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN json_extract(place, '$[13][*]')],
           NULL) AS categories
    FROM place_payloads
)
SELECT
    link,
    page_id,
    texts[1] AS place_id,
    texts[2] AS name,
    coalesce(if(json_type(place, '$[4][8]') LIKE '%INT',
                try_cast(place ->> '$[4][8]' AS BIGINT), NULL), 0) AS reviews,
    coalesce(try_cast((place -> '$[4][7]')::VARCHAR AS DOUBLE), 0) AS rating,
    regexp_replace(split_part(texts[3], '&opi', 1), '^/url\?q=', '') AS website,
    categories[1] AS main_category,
    categories,
    coalesce(nullif(texts[4], ''), texts[5]) AS address
FROM typed
