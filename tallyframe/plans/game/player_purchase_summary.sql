WITH p AS (SELECT DISTINCT * FROM purchases),
t AS (
  SELECT player_id, COUNT(*) AS purchases, COUNT(*) FILTER (WHERE amount > 0) AS positive_purchases,
         SUM(amount) AS net_amount, MIN(purchased_at) AS first_purchase_at, MAX(purchased_at) AS last_purchase_at
  FROM p GROUP BY player_id)
SELECT pl.player_id, r.race, pl.payer,
       COALESCE(t.purchases, 0) AS purchases,
       COALESCE(t.positive_purchases, 0) AS positive_purchases,
       COALESCE(t.net_amount, 0)::DECIMAL(28, 2) AS net_amount,
       t.first_purchase_at, t.last_purchase_at
FROM players pl
LEFT JOIN races r ON r.race_id = pl.race_id
LEFT JOIN t ON t.player_id = pl.player_id
