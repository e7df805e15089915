WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT transaction_id, player_id, purchased_at,
       ROW_NUMBER() OVER w AS seq,
       (purchased_at::DATE - LAG(purchased_at::DATE) OVER w)::INTEGER AS gap_days
FROM p
WINDOW w AS (PARTITION BY player_id ORDER BY purchased_at, transaction_id)
