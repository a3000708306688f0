WITH pieces AS (
    SELECT code,
        trim(split_part(piece, ':', 1), {white_space}) AS aspect,
        trim(piece[strpos(piece, ':') + 1:], {white_space}) AS value
    FROM brand_reviews, unnest(string_split(cat, ', ')) items(piece)
    WHERE code IS NOT NULL AND contains(piece, ':')
)
SELECT code, aspect, count(*) AS n_ratings, avg(value::INT) AS avg_rating
FROM pieces
WHERE aspect != '' AND value IN ('1', '2', '3', '4', '5')
GROUP BY code, aspect
