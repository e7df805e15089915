SELECT COUNT(*) AS rows FROM purchases
