SELECT item_code, COUNT(DISTINCT CASE WHEN amount > 0 THEN player_id END) AS buyers FROM purchases GROUP BY item_code
