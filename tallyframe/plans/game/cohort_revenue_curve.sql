WITH c AS (SELECT player_id, date_trunc('month', registered_at)::DATE AS cohort_month FROM players),
p AS (SELECT DISTINCT transaction_id, player_id, amount, purchased_at FROM purchases),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_players FROM c GROUP BY cohort_month),
m AS (
  SELECT c.cohort_month,
         (12 * (year(p.purchased_at) - year(c.cohort_month)) + month(p.purchased_at) - month(c.cohort_month))::INTEGER
           AS months_since,
         COUNT(*) AS purchases,
         COALESCE(SUM(p.amount), 0)::DECIMAL(28,2) AS net_revenue
  FROM p JOIN c ON c.player_id = p.player_id
  GROUP BY 1, 2),
r AS (
  SELECT m.*, SUM(net_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since)::DECIMAL(28,2)
           AS cumulative_revenue
  FROM m)
SELECT r.cohort_month, r.months_since, s.cohort_players, r.purchases, r.net_revenue, r.cumulative_revenue,
       r.cumulative_revenue::DOUBLE / s.cohort_players AS revenue_per_player
FROM r JOIN sizes s ON s.cohort_month = r.cohort_month
