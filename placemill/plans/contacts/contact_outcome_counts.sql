-- uses: place_contacts
SELECT contact_status, count(*) AS n_places, count(DISTINCT website) AS n_websites
FROM place_contacts
JOIN place_records USING (link)
GROUP BY contact_status
