SELECT p.transaction_id, p.player_id, p.amount, t.player_total
FROM purchases p JOIN (SELECT player_id, SUM(amount) AS player_total FROM purchases GROUP BY player_id) t
  ON t.player_id = p.player_id
