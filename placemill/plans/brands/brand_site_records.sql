-- uses: last_brand_rows, ledger_categories, filtered_images, opening_hours, tagged_faq
SELECT
    b.code,
    b.orignalname,
    fulladdress,
    category,
    (SELECT first(image ORDER BY i.row_id) FROM filtered_images i
     WHERE i.code = b.code AND type = 'MAIN') AS main_image,
    coalesce((SELECT list(image ORDER BY i.row_id) FROM filtered_images i
              WHERE i.code = b.code AND type = 'IMAGE'), []) AS images,
    coalesce((SELECT list(image ORDER BY i.row_id) FROM filtered_images i
              WHERE i.code = b.code AND type = 'MENU'), []) AS menu_images,
    coalesce((SELECT list(struct_pack(day, opening_hour, opening_type, closing_hour, closing_type)
                          ORDER BY strpos('MonTueWedThuFriSatSun', day[:3]), range_pos)
              FROM opening_hours h WHERE h.row_id = b.row_id), []) AS hours,
    (SELECT count(DISTINCT section) FROM tagged_faq f
     WHERE f.code = b.code AND type = 'Question') AS n_questions,
    (SELECT count(review) FROM brand_reviews r WHERE r.code = b.code) AS n_reviews
FROM last_brand_rows b
LEFT JOIN ledger_categories USING (code)
WHERE length(b.code) = 36
