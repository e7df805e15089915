SELECT pl.player_id, COUNT(p.player_id) AS purchases
FROM purchases p RIGHT JOIN players pl USING (player_id) GROUP BY pl.player_id
