WITH numbered AS (
    SELECT player_id, purchased_at, row_number() OVER (PARTITION BY player_id ORDER BY purchased_at) AS n
    FROM (SELECT DISTINCT * FROM purchases WHERE amount <> 0)
)
SELECT player_id, payer, purchased_at AS reached_at FROM numbered JOIN players USING (player_id) WHERE n = 25
