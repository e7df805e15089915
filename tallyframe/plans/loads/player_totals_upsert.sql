WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT player_id, COUNT(*) AS purchases, SUM(amount)::DECIMAL(28, 2) AS net_amount,
       MAX(purchased_at) AS last_purchase_at
FROM p GROUP BY player_id
