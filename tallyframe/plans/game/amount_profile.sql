WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT COUNT(*) AS count_orders,
       SUM(amount)::DECIMAL(28, 2) AS sum_orders,
       MIN(amount) AS min_amount,
       MAX(amount) AS max_amount,
       AVG(amount)::DOUBLE AS avg_amount,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY amount) AS mediana,
       STDDEV_SAMP(amount)::DOUBLE AS stand_dev
FROM p
