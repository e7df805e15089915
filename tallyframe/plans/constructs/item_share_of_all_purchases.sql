SELECT item_code, COUNT(*) AS purchases, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM purchases) AS share
FROM purchases GROUP BY item_code
