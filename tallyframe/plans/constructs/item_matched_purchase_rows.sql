SELECT i.item_code, COUNT(p.transaction_id) AS purchases
FROM game_items i LEFT JOIN purchases p ON p.item_code = i.item_code GROUP BY i.item_code
