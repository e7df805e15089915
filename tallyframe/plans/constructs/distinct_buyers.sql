SELECT COUNT(DISTINCT player_id) AS buyers FROM purchases
