SELECT transaction_id, player_id, purchased_at,
       LAG(purchased_at) OVER (PARTITION BY player_id ORDER BY purchased_at, transaction_id) AS previous_purchased_at
FROM (SELECT DISTINCT * FROM purchases)
