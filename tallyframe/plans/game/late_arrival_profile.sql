WITH p AS (SELECT DISTINCT * FROM purchases),
d AS (
  SELECT received_at::DATE AS day,
         epoch_us(received_at) - epoch_us(purchased_at) AS delay_us
  FROM p)
SELECT day, COUNT(*) AS received,
       COUNT(*) FILTER (WHERE delay_us > 86400000000) AS late,
       MAX(CAST(trunc(delay_us / 1000000.0) AS BIGINT)) AS max_delay_seconds,
       (COUNT(*) FILTER (WHERE delay_us > 86400000000))::DOUBLE / COUNT(*) AS late_share
FROM d GROUP BY day
