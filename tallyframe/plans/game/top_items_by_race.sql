WITH p AS (SELECT DISTINCT * FROM purchases WHERE amount > 0),
per_item AS (
  SELECT r.race, p.item_code, i.item_name, COUNT(DISTINCT p.player_id) AS buyers, COUNT(*) AS sales
  FROM p JOIN players pl ON pl.player_id = p.player_id
         JOIN races r ON r.race_id = pl.race_id
         JOIN game_items i ON i.item_code = p.item_code
  GROUP BY r.race, p.item_code, i.item_name),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY race ORDER BY buyers DESC, sales DESC, item_code) AS pos FROM per_item)
SELECT race, pos::INTEGER AS pos, item_code, item_name, buyers, sales FROM ranked WHERE pos <= 5
