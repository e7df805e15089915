SELECT r.race,
       COUNT(DISTINCT CASE WHEN b.player_id IS NOT NULL THEN p.player_id END) AS all_players_events,
       COUNT(DISTINCT p.player_id) AS all_players,
       COUNT(DISTINCT CASE WHEN b.player_id IS NOT NULL THEN p.player_id END)::DOUBLE
         / NULLIF(COUNT(DISTINCT p.player_id), 0) AS counts
FROM players p
LEFT JOIN races r ON r.race_id = p.race_id
LEFT JOIN (SELECT DISTINCT player_id FROM purchases) b ON b.player_id = p.player_id
GROUP BY r.race
