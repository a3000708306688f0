-- uses: pending_searches, shown_links, listable_places
SELECT search_id, pos AS link_pos, query_text AS query, place_id, name AS orignalname, rating,
    reviews AS num, address AS fulladdress, link AS map_url, main_category AS category,
    categories[1] AS subcate1, categories[2] AS subcate2, categories[3] AS subcate3
FROM pending_searches
JOIN shown_links USING (search_id)
JOIN listable_places USING (link)
