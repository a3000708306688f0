SELECT list_name, parent_term, term,
    (row_number() OVER (PARTITION BY list_name, parent_term ORDER BY min(entry_id)))::INT
        AS term_pos,
    count(*) AS n_entries
FROM (
    SELECT entry_id, list_name, coalesce(trim(parent_term, {white_space}), '') AS parent_term,
        trim(term, {white_space}) AS term
    FROM taxonomy
)
WHERE term != ''
GROUP BY list_name, parent_term, term
