WITH ages AS (
    SELECT row_id, scraped_at AT TIME ZONE 'UTC' AS scraped,
        regexp_extract(
            trim(lower(translate(time_text, chr(160) || chr(8239), '  ')), {white_space}),
            '^(\d+|an?) (second|minute|hour|day|week|month|year)s?(?:[\s\pZ\v\x85]+ago)?$',
            ['count', 'unit']) AS age
    FROM brand_reviews
), dated AS (
    SELECT row_id,
        try(scraped - (regexp_replace(age.count, 'an?', '1') || ' ' || age.unit)::INTERVAL) AS time
    FROM ages
)
SELECT row_id, if(year(time) >= 1, time AT TIME ZONE 'UTC', NULL) AS published_at FROM dated
