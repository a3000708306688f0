-- uses: photo_scores
SELECT code, criterion, category, score,
    list_contains(criteria, trim(criterion, {white_space})) AS is_listed,
    score BETWEEN 6.0 AND 9.5 AS in_range,
    avg(score) FILTER (in_range) OVER (PARTITION BY category, trim(criterion, {white_space}))
        AS category_mean
FROM photo_scores
