-- uses: place_records, contact_response_classes
SELECT link, place_id, website,
    EXISTS (FROM contact_response_classes c WHERE c.website = p.website AND outcome = 'ok')
        AS is_cached
FROM place_records p
WHERE website != ''
