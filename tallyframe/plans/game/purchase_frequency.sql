WITH p AS (SELECT DISTINCT * FROM purchases),
per_player AS (SELECT player_id, COUNT(*) FILTER (WHERE amount <> 0) AS count_ords FROM p GROUP BY player_id),
eligible AS (
  SELECT e.player_id, pl.payer, e.count_ords
  FROM per_player e JOIN players pl ON pl.player_id = e.player_id
  WHERE e.count_ords >= 25),
gaps AS (
  SELECT p.player_id,
         p.purchased_at::DATE - LAG(p.purchased_at::DATE) OVER (
           PARTITION BY p.player_id ORDER BY p.purchased_at, p.transaction_id) AS gap
  FROM p JOIN eligible e ON e.player_id = p.player_id),
stat AS (
  SELECT e.player_id, e.payer, e.count_ords, AVG(g.gap) AS avg_days_p
  FROM eligible e JOIN gaps g ON g.player_id = e.player_id
  GROUP BY e.player_id, e.payer, e.count_ords),
ranked AS (SELECT *, NTILE(3) OVER (ORDER BY avg_days_p, player_id) AS tier FROM stat)
SELECT CASE tier WHEN 1 THEN 'высокая частота' WHEN 2 THEN 'умеренная частота' ELSE 'низкая частота' END AS rank,
       COUNT(*) AS all_players,
       COUNT(*) FILTER (WHERE payer = 1) AS paying_users,
       (COUNT(*) FILTER (WHERE payer = 1))::DOUBLE / COUNT(*) AS proc_payer,
       AVG(count_ords) AS avg_ords,
       AVG(avg_days_p) AS avg_days
FROM ranked GROUP BY tier
