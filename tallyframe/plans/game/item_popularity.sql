WITH p AS (SELECT DISTINCT * FROM purchases WHERE amount > 0),
per_item AS (
  SELECT item_code, COUNT(*) AS count_items, COUNT(DISTINCT player_id) AS count_players
  FROM p GROUP BY item_code),
named AS (
  SELECT DISTINCT i.item_name AS game_items, count_items, count_players
  FROM per_item JOIN game_items i ON i.item_code = per_item.item_code
  WHERE i.item_name IS NOT NULL)
SELECT game_items, count_items, count_players,
       count_players::DOUBLE / (SELECT COUNT(*) FROM players) AS proc_players,
       count_items::DOUBLE / SUM(count_items) OVER () AS proc_items
FROM named
ORDER BY count_players DESC
