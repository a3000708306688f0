SELECT
    row_id,
    try_cast(replace(regexp_extract(star, '\d+([.,]\d+)?'), ',', '.') AS DOUBLE) AS rating,
    nullif(try_cast(totals[1] AS BIGINT), 0) AS user_reviews,
    nullif(try_cast(totals[2] AS BIGINT), 0) AS user_photos,
    coalesce(contains(lower(status_text), 'local '), false) AS is_local_guide,
    nullif(regexp_extract(reviewer_url, 'https://maps\.example/maps/contrib/\d+'), '')
        || '/reviews?entry=ttu' AS contributor_url
FROM (
    SELECT *, regexp_extract_all(translate(status_text, '.,', ''), '\d+') AS totals
    FROM brand_reviews
)
