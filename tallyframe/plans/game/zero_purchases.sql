WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT COUNT(*) FILTER (WHERE amount = 0) AS free_orders,
       (COUNT(*) FILTER (WHERE amount = 0))::DOUBLE / NULLIF(COUNT(*), 0) AS share
FROM p
