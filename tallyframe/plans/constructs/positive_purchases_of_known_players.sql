SELECT p.transaction_id, p.player_id, pl.payer, p.amount
FROM purchases p LEFT JOIN players pl ON pl.player_id = p.player_id WHERE p.amount > 0 AND pl.player_id IS NOT NULL
