WITH p AS (SELECT DISTINCT * FROM purchases),
flagged AS (
  SELECT *, CASE WHEN LAG(purchased_at) OVER w IS NULL
                   OR purchased_at - LAG(purchased_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM p WINDOW w AS (PARTITION BY player_id ORDER BY purchased_at, transaction_id)),
numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY player_id ORDER BY purchased_at, transaction_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged)
SELECT player_id, MIN(purchased_at) AS session_start, MAX(purchased_at) AS session_end,
       COUNT(*) AS purchases, SUM(amount)::DECIMAL(28, 2) AS net_amount
FROM numbered GROUP BY player_id, session_no
