WITH c AS (SELECT player_id, date_trunc('month', registered_at)::DATE AS cohort_month FROM players),
a AS (SELECT DISTINCT player_id, date_trunc('month', purchased_at)::DATE AS m FROM purchases WHERE amount > 0),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_players FROM c GROUP BY cohort_month),
act AS (
  SELECT c.cohort_month,
         (12 * (year(a.m) - year(c.cohort_month)) + month(a.m) - month(c.cohort_month))::INTEGER AS months_since,
         COUNT(*) AS active_players
  FROM a JOIN c ON c.player_id = a.player_id
  GROUP BY 1, 2)
SELECT act.cohort_month, act.months_since, s.cohort_players, act.active_players,
       act.active_players::DOUBLE / s.cohort_players AS retention
FROM act JOIN sizes s ON s.cohort_month = act.cohort_month
