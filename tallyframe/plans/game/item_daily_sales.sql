WITH p AS (SELECT DISTINCT * FROM purchases WHERE amount > 0),
s AS (
  SELECT item_code, purchased_at::DATE AS day, COUNT(*) AS sales, COUNT(DISTINCT player_id) AS buyers,
         SUM(amount)::DECIMAL(28, 2) AS revenue
  FROM p GROUP BY item_code, purchased_at::DATE)
SELECT s.item_code, s.day, i.item_name, s.sales, s.buyers, s.revenue
FROM s LEFT JOIN game_items i ON i.item_code = s.item_code
