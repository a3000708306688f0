-- The place in each link's newest readable page, as JSON.
WITH states AS (
    SELECT *, try_cast(split_part(
        regexp_extract(html, '(?s);window\.APP_INITIALIZATION_STATE=(.*)', 1),
        ';window.APP_FLAGS', 1) AS JSON) AS state
    FROM place_pages
), records AS (
    SELECT *, try_cast(regexp_replace(state ->> '$[3][6]', '^\)\]\}''', '') AS JSON) AS record
    FROM states
    WHERE json_type(state, '$[3][6]') = 'VARCHAR'
)
SELECT link, page_id, record -> '$[6]' AS place
FROM records
WHERE record IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY link ORDER BY fetched_at DESC, page_id DESC) = 1
