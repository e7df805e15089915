SELECT item_code, COUNT(*) AS sales FROM purchases GROUP BY item_code ORDER BY sales DESC NULLS FIRST
