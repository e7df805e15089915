SELECT DISTINCT player_id, item_code FROM purchases
