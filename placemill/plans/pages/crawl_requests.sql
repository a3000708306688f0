-- uses: pending_codes
SELECT
    needed.kind,
    p.code,
    needed.page_key,
    CASE
        WHEN needed.kind != 'geocode' THEN if(contains(p.map_url, 'data=!'), p.map_url, NULL)
        WHEN p.place_id != '' THEN 'place_id=' || p.place_id
        ELSE nullif(concat_ws(' ', nullif(orignalname, ''), nullif(fulladdress, '')), '')
    END AS request
FROM pending_codes p
JOIN (
    VALUES ('profile', 'profile', ''), ('images', 'gallery', 'all'), ('features', 'about', ''),
        ('reviews', 'reviews', ''), ('location', 'geocode', '')
) needed(job_name, kind, page_key) USING (job_name)
LEFT JOIN brands b ON job_name = 'location' AND b.row_id = p.row_id
ANTI JOIN page_captures c
    ON c.kind = needed.kind AND target_key = p.code AND c.page_key = needed.page_key
    AND http_status = 200 AND html IS NOT NULL
