-- uses: place_records
SELECT filter_name, link, place_id, name, website, reviews
FROM (
    SELECT 'with_website' AS filter_name, * FROM place_records WHERE website IS NOT NULL
    UNION ALL
    SELECT 'with_reviews', * FROM place_records WHERE reviews >= 1
    UNION ALL
    SELECT 'reviewed_without_website', * FROM place_records WHERE website IS NULL AND reviews >= 1
)
