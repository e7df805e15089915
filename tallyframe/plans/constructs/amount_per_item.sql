SELECT item_code, SUM(amount)::DECIMAL(28, 2) AS amount FROM purchases GROUP BY item_code
