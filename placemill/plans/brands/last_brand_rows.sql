-- Each code's last row in the main file.
SELECT * FROM brands QUALIFY row_id = max(row_id) OVER (PARTITION BY code)
