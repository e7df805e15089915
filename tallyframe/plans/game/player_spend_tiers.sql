WITH p AS (SELECT DISTINCT * FROM purchases),
s AS (SELECT player_id, SUM(amount) AS spend FROM p GROUP BY player_id)
SELECT pl.player_id, COALESCE(s.spend, 0)::DECIMAL(28, 2) AS spend,
       NTILE(10) OVER (ORDER BY COALESCE(s.spend, 0), pl.player_id)::INTEGER AS tier
FROM players pl LEFT JOIN s ON s.player_id = pl.player_id
