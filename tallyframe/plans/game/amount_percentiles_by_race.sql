WITH p AS (SELECT DISTINCT * FROM purchases WHERE amount > 0),
named AS (
  SELECT r.race, p.amount FROM p JOIN players pl ON pl.player_id = p.player_id
  LEFT JOIN races r ON r.race_id = pl.race_id),
ps AS (SELECT UNNEST([0.1, 0.25, 0.5, 0.75, 0.9, 0.99]) AS p),
ranked AS (
  SELECT race, amount, ROW_NUMBER() OVER (PARTITION BY race ORDER BY amount) AS rn,
         COUNT(*) OVER (PARTITION BY race) AS n
  FROM named)
SELECT r.race, ps.p::DOUBLE AS p, r.n AS amounts, r.amount AS value
FROM ranked r JOIN ps ON r.rn = CEIL(ps.p::DECIMAL(20, 10) * r.n)
