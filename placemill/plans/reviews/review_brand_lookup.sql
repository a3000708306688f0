-- uses: last_brand_rows, ledger_categories
SELECT r.row_id, code, orignalname, fulladdress, category
FROM brand_reviews r
LEFT JOIN last_brand_rows USING (code)
LEFT JOIN ledger_categories USING (code)
