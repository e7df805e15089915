WITH b AS (SELECT DISTINCT player_id FROM purchases WHERE amount > 0)
SELECT date_trunc('month', pl.registered_at)::DATE AS cohort,
       COUNT(*) AS players,
       COUNT(b.player_id) AS buyers,
       COUNT(*) FILTER (WHERE pl.payer = 1) AS payers,
       COUNT(b.player_id)::DOUBLE / COUNT(*) AS conversion
FROM players pl LEFT JOIN b ON b.player_id = pl.player_id
GROUP BY date_trunc('month', pl.registered_at)::DATE
