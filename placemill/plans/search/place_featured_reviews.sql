-- uses: featured_review_payloads
WITH typed AS (
    SELECT *,
        [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN json_extract(review, [
            '$[0]', '$[2][15][0][0]', '$[2][15][1][0]', '$[1][6]', '$[1][4][0][12][0]',
            '$[3][14][0][0]', '$[3][14][1][0]', '$[3][3]', '$[3][4]'])] AS texts,
        [if(json_type(v) LIKE '%INT', try_cast(v AS BIGINT), NULL) FOR v IN json_extract(review, [
            '$[1][2]', '$[1][3]', '$[3][1]', '$[3][2]',
            '$[4][1]', '$[1][4][0][1]', '$[1][4][0][2]'])] AS numbers
    FROM featured_review_payloads
)
SELECT
    link,
    review_pos,
    texts[1] AS review_id,
    try_cast((review -> '$[2][0][0]')::VARCHAR AS DOUBLE) AS rating,
    texts[2] AS review_text,
    texts[4] AS published_at,
    strftime(make_timestamp(coalesce(nullif(numbers[1], 0), nullif(numbers[2], 0))),
             '%Y-%m-%dT%H:%M:%S') AS published_at_date,
    nullif(texts[6], '') AS response_from_owner_text,
    coalesce(nullif(texts[8], ''), nullif(texts[9], '')) AS response_from_owner_ago,
    strftime(make_timestamp(coalesce(nullif(numbers[3], 0), nullif(numbers[4], 0))),
             '%Y-%m-%dT%H:%M:%S') AS response_from_owner_date,
    numbers[5] AS review_likes_count,
    numbers[6] AS total_number_of_reviews_by_reviewer,
    numbers[7] AS total_number_of_photos_by_reviewer,
    coalesce(contains(lower(texts[5]), 'local '), false) AS is_local_guide,
    texts[3] AS review_translated_text,
    nullif(texts[7], '') AS response_from_owner_translated_text
FROM typed
