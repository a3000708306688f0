SELECT
    w.row_id,
    w.place_id,
    w.code AS queued_code,
    if(b.row_id IS NULL, w.code, b.code) AS code,
    if(b.row_id IS NULL, w.map_url, b.map_url) AS map_url,
    b.orignalname,
    b.rating,
    b.row_id IS NOT NULL AS matched
FROM work_list w
LEFT JOIN (SELECT * FROM brands QUALIFY row_id = min(row_id) OVER (PARTITION BY place_id)) b
    ON b.place_id = w.place_id
