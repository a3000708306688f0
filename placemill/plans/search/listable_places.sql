-- The places that pass the listing gate.
-- uses: place_records
SELECT *
FROM place_records
WHERE reviews > 10 AND rating >= 3.8 AND name IS DISTINCT FROM '' AND address IS DISTINCT FROM ''
