WITH p AS (SELECT DISTINCT * FROM purchases),
s AS (
  SELECT item_code, COUNT(*) FILTER (WHERE amount > 0) AS sales, COUNT(*) FILTER (WHERE amount < 0) AS refunds,
         -SUM(CASE WHEN amount < 0 THEN amount END) AS refunded_amount
  FROM p GROUP BY item_code)
SELECT i.item_code, i.item_name, COALESCE(s.sales, 0) AS sales, COALESCE(s.refunds, 0) AS refunds,
       COALESCE(s.refunded_amount, 0)::DECIMAL(28, 2) AS refunded_amount,
       COALESCE(s.refunds, 0)::DOUBLE / NULLIF(COALESCE(s.sales, 0), 0) AS refund_rate
FROM game_items i LEFT JOIN s ON s.item_code = i.item_code
