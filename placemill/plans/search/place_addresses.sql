-- uses: place_records
SELECT link, place_id, part[1] AS ward, part[2] AS street, part[4] AS city,
    part[5] AS postal_code, part[6] AS state, part[7] AS country_code
FROM (
    SELECT link, [if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
                  FOR v IN json_extract(place, '$[183][1][*]')] AS part
    FROM place_payloads
)
JOIN place_records USING (link)
