WITH sales AS (
    SELECT date_trunc('month', u.purchased_at)::DATE AS month, r.race, p.payer, u.player_id, u.amount
    FROM (SELECT DISTINCT * FROM purchases WHERE amount > 0) u
    LEFT JOIN players p ON p.player_id = u.player_id
    LEFT JOIN races r ON r.race_id = p.race_id
)
SELECT month, race, payer, grouping(month) = 1 AS all_months, grouping(race) = 1 AS all_races,
       grouping(payer) = 1 AS all_payers, count(*) AS sales, count(DISTINCT player_id) AS buyers, sum(amount) AS revenue
FROM sales
GROUP BY CUBE (month, race, payer)
HAVING count(*) > 0
