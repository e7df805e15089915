WITH p AS (SELECT DISTINCT * FROM purchases WHERE amount > 0),
shared AS (
  SELECT item_name, COUNT(DISTINCT item_code) AS codes FROM game_items
  WHERE item_name IS NOT NULL GROUP BY item_name HAVING COUNT(DISTINCT item_code) >= 2),
codes AS (SELECT DISTINCT i.item_code, i.item_name FROM game_items i JOIN shared s ON s.item_name = i.item_name),
sold AS (
  SELECT c.item_name, COUNT(*) AS sales, COUNT(DISTINCT p.player_id) AS buyers
  FROM p JOIN codes c ON c.item_code = p.item_code GROUP BY c.item_name)
SELECT s.item_name, s.codes, COALESCE(sold.sales, 0) AS sales, COALESCE(sold.buyers, 0) AS buyers
FROM shared s LEFT JOIN sold ON sold.item_name = s.item_name
