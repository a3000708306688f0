-- uses: uniform_opening_hours
WITH entries AS (
    SELECT row_id, code, orignalname, entry_pos,
        split_part(trim(split_part(entry, ',', 1), {white_space}), ' ', 1) AS day,
        entry[strpos(entry, ',') + 1:] AS times,
        contains(times, 'Open 24 hours') AS all_day
    FROM brands, unnest(string_split(hour_text, '; ')) WITH ORDINALITY items(entry, entry_pos)
    WHERE (contains(hour_text, '; ') OR NOT contains(hour_text, '-'))
        AND regexp_matches(entry, '^[A-Za-z()' || {white_space} || ']+,')
), pieces AS (
    SELECT *,
        entry_pos = max(entry_pos) OVER (PARTITION BY row_id, day) AS is_last,
        regexp_extract_all(piece, '(\d\d?)(:\d\d)?', 1)::INT[] AS h,
        [coalesce(try_cast(x AS INT), 0)
         FOR x IN regexp_extract_all(piece, '\d\d?(?::(\d\d))?', 1)] AS m,
        regexp_extract_all(piece, '\b[AP]M\b') AS halves
    FROM entries,
        unnest(if(all_day, [''], string_split(times, ', '))) WITH ORDINALITY items(piece, pos)
)
SELECT row_id, code, day,
    (row_number() OVER (PARTITION BY row_id, day ORDER BY pos))::INT AS range_pos,
    if(all_day, '00:01', printf('%02d:%02d', h[1], m[1])) AS opening_hour,
    coalesce(halves[1], 'AM') AS opening_type,
    if(all_day, '23:59', printf('%02d:%02d', h[2], m[2])) AS closing_hour,
    if(all_day, 'PM', coalesce(halves[2], 'AM')) AS closing_type,
    orignalname
FROM pieces
WHERE is_last AND (all_day OR len(h) = 2)
    AND day IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
    AND row_id NOT IN (
        SELECT row_id FROM pieces
        WHERE len(h) = 2 AND (list_min(h) < 1 OR list_max(h) > 12 OR list_max(m) > 59))
UNION ALL
SELECT * FROM uniform_opening_hours
