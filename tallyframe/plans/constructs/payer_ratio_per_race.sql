SELECT race_id, COUNT(*) FILTER (WHERE payer = 1)::DOUBLE / COUNT(*) AS payer_ratio
FROM players GROUP BY race_id
