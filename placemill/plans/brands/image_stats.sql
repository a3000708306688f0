WITH codes AS (
    SELECT count(image_type) AS n_images, count(DISTINCT image_type) AS own_types,
        (SELECT count(DISTINCT image_type) FROM brand_images) AS all_types
    FROM brand_images
    WHERE code IS NOT NULL
    GROUP BY code
)
SELECT
    image_type,
    round_even(count(*) / count(DISTINCT code), 0)::BIGINT AS avg_per_code,
    (SELECT max(all_types) FROM codes) AS n_types,
    (SELECT round_even(avg(n_images), 0)::BIGINT FROM codes) AS avg_images_per_code,
    (SELECT count(*) FROM codes WHERE own_types = all_types) AS codes_with_all_types
FROM brand_images
WHERE code IS NOT NULL AND image_type IS NOT NULL
GROUP BY image_type
