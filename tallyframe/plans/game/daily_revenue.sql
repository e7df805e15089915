WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT purchased_at::DATE AS day,
       COUNT(*) AS purchases,
       COUNT(DISTINCT CASE WHEN amount > 0 THEN player_id END) AS buyers,
       COALESCE(SUM(CASE WHEN amount > 0 THEN amount END), 0)::DECIMAL(28, 2) AS gross,
       COALESCE(SUM(CASE WHEN amount < 0 THEN amount END), 0)::DECIMAL(28, 2) AS refunds,
       (COALESCE(SUM(CASE WHEN amount > 0 THEN amount END), 0)
        + COALESCE(SUM(CASE WHEN amount < 0 THEN amount END), 0))::DECIMAL(28, 2) AS net,
       COUNT(*) FILTER (WHERE amount = 0) AS free_grants
FROM p GROUP BY purchased_at::DATE
