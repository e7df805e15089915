WITH spend AS (
  SELECT player_id, SUM(amount) AS spend FROM (SELECT DISTINCT * FROM purchases WHERE amount > 0) GROUP BY player_id)
SELECT player_id, spend FROM spend WHERE spend > (SELECT AVG(spend) FROM spend)
