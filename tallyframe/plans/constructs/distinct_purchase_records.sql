SELECT COUNT(*) AS records FROM (SELECT DISTINCT * FROM purchases)
