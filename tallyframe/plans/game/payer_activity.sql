WITH p AS (SELECT DISTINCT * FROM purchases WHERE amount > 0),
buyers AS (
  SELECT pl.payer, p.player_id, COUNT(*) AS n, SUM(p.amount) AS s
  FROM p JOIN players pl ON pl.player_id = p.player_id
  GROUP BY pl.payer, p.player_id)
SELECT payer, COUNT(*) AS all_players,
       SUM(n)::DOUBLE / COUNT(*) AS avg_ords_player,
       SUM(s)::DOUBLE / COUNT(*) AS avg_amount_player
FROM buyers GROUP BY payer
