-- uses: search_feed_links, listable_places
WITH found AS (
    SELECT f.*, p.place_id, g.place_id AS gated_id,
        min(search_id) OVER (PARTITION BY g.place_id) AS first_search
    FROM search_feed_links f
    LEFT JOIN place_records p USING (link)
    LEFT JOIN listable_places g USING (link)
)
SELECT
    search_id,
    query_text,
    count(DISTINCT link) AS n_links,
    count(DISTINCT link) FILTER (is_spending_on_ads) AS n_sponsored,
    count(DISTINCT place_id) AS n_places,
    count(DISTINCT gated_id) AS n_gated,
    count(DISTINCT gated_id) FILTER (first_search = search_id) AS n_new
FROM searches
LEFT JOIN found USING (search_id)
GROUP BY ALL
