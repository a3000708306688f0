-- uses: opening_hours
SELECT
    count(DISTINCT code) AS codes_before,
    count(DISTINCT code) FILTER (hour_text IS NOT NULL) AS codes_after,
    (SELECT count(DISTINCT code) FROM opening_hours) AS codes_with_ranges
FROM brands
