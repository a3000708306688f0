-- uses: place_records, website_contacts
WITH joined AS (
    SELECT *,
        CASE WHEN website IS NULL THEN 'NO_WEBSITE'
             WHEN outcome IS NULL OR outcome = 'RATE_LIMITED' THEN 'NO_ANSWER'
             ELSE outcome
        END AS contact_status
    FROM place_records
    LEFT JOIN website_contacts USING (website)
)
SELECT
    link,
    place_id,
    contact_status,
    CASE contact_status WHEN 'ok' THEN COLUMNS('^(emails|phones)$')
        WHEN 'NO_WEBSITE' THEN [] ELSE [contact_status] END,
    CASE WHEN contact_status IN ('ok', 'NO_WEBSITE')
        THEN COLUMNS('linkedin|twitter|facebook|youtube|instagram|pinterest|github|snapchat|tiktok')
        ELSE contact_status END
FROM joined
