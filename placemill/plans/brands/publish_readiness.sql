-- uses: last_brand_rows, filtered_images
WITH facts AS (
    SELECT *,
        coalesce((SELECT list(DISTINCT type) FROM filtered_images i WHERE i.code = b.code), [])
            AS types,
        coalesce((SELECT list(DISTINCT job_name) FROM job_ledger
                  WHERE record_key = b.code AND outcome = 'success'), []) AS done,
        (SELECT count(*) FROM brand_reviews r WHERE r.code = b.code) AS collected
    FROM last_brand_rows b
    WHERE length(code) = 36
)
SELECT
    code,
    flatten([
        if(emble IS NOT NULL AND orignalname IS NOT NULL AND fulladdress IS NOT NULL
           AND rating IS NOT NULL AND num_reviews IS NOT NULL AND num_image > 5
           AND hour_text IS DISTINCT FROM 'Closed', [], ['profile']),
        if(len(types) > 0, [], ['images']),
        if(collected >= 10, [], ['reviews']),
        if('overview' IN done, [], ['overview']),
        if('photo' IN done, [], ['photo']),
        if('menu' IN done OR 'MENU' NOT IN types, [], ['menu'])
    ]) AS missing,
    len(missing) = 0 AS is_ready
FROM facts
