SELECT race_id, COUNT(*) AS players, COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS share
FROM players GROUP BY race_id
