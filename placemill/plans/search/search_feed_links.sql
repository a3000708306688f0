-- uses: shown_links
WITH kept AS (
    SELECT *
    FROM shown_links
    JOIN searches USING (search_id)
    WHERE link IS NOT NULL
    QUALIFY max_results IS NULL OR pos = min(pos) OVER (PARTITION BY search_id, link)
)
SELECT
    search_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY pos))::INT AS link_pos,
    link,
    coalesce(list_contains(sponsored_links, link), false) AS is_spending_on_ads
FROM kept
QUALIFY max_results IS NULL OR link_pos <= max_results
