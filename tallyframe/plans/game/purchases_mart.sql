SELECT u.*, p.payer, p.registered_at, r.race, i.item_name,
       p.player_id IS NOT NULL AS known_player, i.item_code IS NOT NULL AS known_item
FROM (SELECT DISTINCT * FROM purchases) u
LEFT JOIN players p ON p.player_id = u.player_id
LEFT JOIN races r ON r.race_id = p.race_id
LEFT JOIN game_items i ON i.item_code = u.item_code
