WITH states AS (
    SELECT search_id, try_cast(split_part(
        regexp_extract(page_html, '(?s);window\.APP_INITIALIZATION_STATE=(.*)', 1),
        ';window.APP_FLAGS', 1) AS JSON) AS state
    FROM searches
    WHERE links IS NULL
), candidates AS (
    SELECT search_id,
        [v ->> '$'
         FOR v IN json_extract(
             try_cast(regexp_replace(state ->> '$[3][#-1]', '^\)\]\}''', '') AS JSON),
             ['$[6][27]', '$[0][1][0][14][27]'])
         IF json_type(v) = 'VARCHAR' AND (v ->> '$') != ''][1] AS link
    FROM states
    WHERE json_type(state, '$[3][#-1]') = 'VARCHAR'
)
SELECT search_id, link
FROM candidates
WHERE regexp_matches(link, '^(\w+:)?(//[^/?#]*)?/maps/place')
