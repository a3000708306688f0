-- A stream must end with the same reviews as one pass over the whole table.
-- uses: distinct_reviews
SELECT * FROM distinct_reviews
