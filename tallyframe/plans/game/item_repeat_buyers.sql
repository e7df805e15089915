WITH p AS (SELECT DISTINCT * FROM purchases WHERE amount > 0 AND item_code IS NOT NULL),
pp AS (SELECT item_code, player_id, COUNT(*) AS n FROM p GROUP BY 1, 2),
per AS (
  SELECT item_code, SUM(n)::BIGINT AS sales, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers
  FROM pp GROUP BY 1)
SELECT per.item_code, i.item_name, per.sales, per.buyers, per.repeat_buyers,
       per.repeat_buyers::DOUBLE / per.buyers AS repeat_share
FROM per LEFT JOIN game_items i ON i.item_code = per.item_code
