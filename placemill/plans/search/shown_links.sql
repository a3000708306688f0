-- Every element of each search's feed, or its candidate, with its position.
-- uses: search_candidate_links
SELECT search_id, pos::INT AS pos, link
FROM searches, unnest(links) WITH ORDINALITY items(link, pos)
UNION ALL
SELECT search_id, 1, link FROM search_candidate_links
