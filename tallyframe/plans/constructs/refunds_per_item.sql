SELECT item_code, COUNT(CASE WHEN amount < 0 THEN 1 END) AS refunds FROM purchases GROUP BY item_code
