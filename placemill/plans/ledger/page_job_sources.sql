-- The rows with a valid code that each page job works through.
SELECT 'profile' AS job_name, code, row_id, map_url, place_id
FROM work_list
WHERE length(code) = 36
UNION ALL
SELECT unnest(['images', 'features', 'reviews', 'faq', 'location']), code, row_id, map_url, place_id
FROM brands
WHERE length(code) = 36
