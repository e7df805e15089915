SELECT DISTINCT p.*
FROM purchases p
WHERE p.player_id IN (SELECT player_id FROM players)
  AND p.item_code IN (SELECT item_code FROM game_items)
  AND p.amount IS NOT NULL
