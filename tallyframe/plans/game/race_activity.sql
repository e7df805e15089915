WITH p AS (SELECT DISTINCT * FROM purchases WHERE amount > 0),
per_player AS (SELECT player_id, COUNT(*) AS n, SUM(amount) AS s FROM p GROUP BY player_id),
head AS (SELECT race_id, COUNT(*) AS all_players FROM players GROUP BY race_id),
per_race AS (
  SELECT pl.race_id, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE pl.payer = 1) AS payers,
         SUM(n) AS ords, SUM(s) AS amount
  FROM per_player JOIN players pl ON pl.player_id = per_player.player_id
  GROUP BY pl.race_id),
pooled AS (
  SELECT r.race, h.all_players, SUM(buyers) AS buyers, SUM(payers) AS payers, SUM(ords) AS ords, SUM(amount) AS amount
  FROM per_race JOIN head h ON h.race_id = per_race.race_id JOIN races r ON r.race_id = per_race.race_id
  GROUP BY r.race, h.all_players)
SELECT race, all_players,
       buyers::DOUBLE / all_players AS proc_events_players,
       payers::DOUBLE / all_players AS proc_payer_players,
       ords::DOUBLE / all_players AS avg_ords,
       amount::DOUBLE / ords AS avg_amount,
       amount::DOUBLE / all_players AS avg_sum_ords
FROM pooled
