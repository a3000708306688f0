WITH split AS (
    SELECT line_id,
        [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
         FOR field IN regexp_extract_all(csv_record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM faq_lines
    WHERE csv_record != ''
        AND NOT regexp_full_match(csv_record, '\x{FEFF}?code,map_url,question,answer')
        AND regexp_full_match(csv_record || ',', '(("([^"]|"")*"|[^",][^,]*|),){1,4}')
)
SELECT line_id, fields[1] AS code, fields[2] AS map_url, fields[3] AS question, fields[4] AS answer
FROM split
