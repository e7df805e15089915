SELECT transaction_id, player_id, amount, AVG(amount) OVER (PARTITION BY player_id) AS player_mean
FROM purchases
