-- uses: search_feed_links, place_records
SELECT
    search_id,
    link_pos,
    place_id,
    link,
    nullif(regexp_extract(link, '(?i)0x[0-9a-f]+:0x[0-9a-f]+'), '') AS feature_id,
    least(s.max_reviews, reviews) AS max_reviews,
    greatest(ceil(least(s.max_reviews, reviews) / 10), 0)::BIGINT AS n_pages,
    coalesce(nullif(lang, ''), 'en') AS lang
FROM search_feed_links
JOIN searches s USING (search_id)
JOIN place_records USING (link)
WHERE reviews >= 1
