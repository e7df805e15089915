SELECT p.player_id, p.race_id AS player_race_id, r.race_id AS race_race_id, r.race
FROM players p LEFT JOIN races r ON p.race_id = r.race_id
