WITH RECURSIVE claims AS (
    SELECT code, unnest([
        'place ' || nullif(place_id, ''),
        'feature ' || nullif(regexp_extract(lower(map_url), '0x[0-9a-f]+:0x[0-9a-f]+'), ''),
        'phone ' || nullif(regexp_extract(regexp_replace(phone, '\D', '', 'g'), '\d{7,}'), '')
    ]) AS identifier
    FROM brands
    WHERE length(code) = 36
), reached(code, other) AS (
    SELECT code, code FROM claims
    UNION
    SELECT r.code, onward.code
    FROM reached r
    JOIN claims own ON own.code = r.other
    JOIN claims onward ON onward.identifier = own.identifier
)
SELECT code, min(other) AS cluster_code, count(*) AS cluster_size FROM reached GROUP BY code
