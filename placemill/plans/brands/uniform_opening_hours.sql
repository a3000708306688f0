WITH parsed AS (
    SELECT *,
        contains(hour_text, 'Open 24 hours') AS all_day,
        regexp_extract_all(hour_text, '(\d\d?):(\d\d)', 1)::INT[] AS h,
        regexp_extract_all(hour_text, '(\d\d?):(\d\d)', 2)::INT[] AS m,
        regexp_extract_all(hour_text, '\b[AP]M\b') AS halves,
        ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'] AS weekdays
    FROM brands
    WHERE contains(hour_text, '-') AND NOT contains(hour_text, '; ')
)
SELECT row_id, code, unnest(weekdays) AS day, 1 AS range_pos, '00:01' AS opening_hour,
    'AM' AS opening_type, '23:59' AS closing_hour, 'PM' AS closing_type, orignalname
FROM parsed
WHERE all_day
UNION ALL
SELECT row_id, code, unnest(weekdays[1:6]), 1,
    printf('%02d:%02d', (h[1] + 11) % 12 + 1, m[1]),
    coalesce(halves[1], if(h[1] >= 12, 'PM', 'AM')),
    printf('%02d:%02d', (h[2] + 11) % 12 + 1, m[2]),
    coalesce(halves[2], if(h[2] >= 12, 'PM', 'AM')),
    orignalname
FROM parsed
WHERE NOT all_day AND len(h) = 2 AND list_max(h) <= 23 AND list_max(m) <= 59 AND len(halves) != 1
