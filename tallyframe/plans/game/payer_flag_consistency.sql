WITH c AS (SELECT player_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM purchases WHERE amount > 0) GROUP BY player_id),
j AS (SELECT pl.player_id, pl.payer, COALESCE(c.n, 0) AS positive_purchases
      FROM players pl LEFT JOIN c ON c.player_id = pl.player_id)
SELECT player_id, payer, positive_purchases,
       CASE WHEN payer = 1 AND positive_purchases = 0 THEN 'payer_without_purchase'
            WHEN payer = 0 AND positive_purchases > 0 THEN 'buyer_not_flagged' END AS issue
FROM j
WHERE (payer = 1 AND positive_purchases = 0) OR (payer = 0 AND positive_purchases > 0)
