WITH p AS (SELECT DISTINCT * FROM purchases WHERE amount > 0),
active AS (SELECT DISTINCT player_id, date_trunc('month', purchased_at)::DATE AS month FROM p),
firsts AS (SELECT player_id, MIN(month) AS first_month FROM active GROUP BY player_id)
SELECT a.month, COUNT(*) AS buyers,
       COUNT(*) FILTER (WHERE pl.payer = 1) AS payer_buyers,
       COUNT(*) FILTER (WHERE a.month = f.first_month) AS new_buyers
FROM active a JOIN firsts f ON f.player_id = a.player_id
LEFT JOIN players pl ON pl.player_id = a.player_id
GROUP BY a.month
