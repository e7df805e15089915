SELECT year(purchased_at)::INTEGER AS year, month(purchased_at)::INTEGER AS month, COUNT(*) AS purchases
FROM purchases GROUP BY 1, 2
