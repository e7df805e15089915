SELECT race_id, p.player_id, p.payer, r.race FROM players p LEFT JOIN races r USING (race_id)
