SELECT COUNT(DISTINCT player_id) AS all_players,
       COUNT(DISTINCT CASE WHEN payer = 1 THEN player_id END) AS payer_players,
       COUNT(DISTINCT CASE WHEN payer = 1 THEN player_id END)::DOUBLE / NULLIF(COUNT(DISTINCT player_id), 0) AS counts
FROM players
