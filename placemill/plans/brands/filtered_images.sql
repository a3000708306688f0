WITH mapped AS (
    SELECT *,
        CASE image_type WHEN 'banner' THEN 'MAIN' WHEN 'general_image' THEN 'IMAGE'
            WHEN 'menu_image' THEN 'MENU' ELSE image_type END AS kind
    FROM brand_images
), promoted AS (
    SELECT row_id, code, image,
        if(kind = 'IMAGE' AND NOT bool_or(kind = 'MAIN') OVER (PARTITION BY code)
            AND row_id = min(row_id) OVER (PARTITION BY code, kind), 'MAIN', kind) AS type,
        menu_check, map_url
    FROM mapped
    WHERE code IS NOT NULL AND kind IN ('MAIN', 'IMAGE', 'MENU')
)
SELECT *
FROM promoted
QUALIFY count(*) FILTER (type = 'IMAGE') OVER (PARTITION BY code) >= 6
    AND (type != 'MENU' OR count(*) OVER (PARTITION BY code, type) >= 6)
