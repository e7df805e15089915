SELECT MIN(total_area) AS min_area, MAX(total_area) AS max_area,
       ROUND(AVG(total_area)::DECIMAL(38, 10), 2)::DOUBLE AS avg_area,
       quantile_cont(total_area, 0.5) AS mediana,
       ROUND(quantile_cont(total_area, 0.99)::DECIMAL(38, 10), 1)::DOUBLE AS perc_99
FROM flats
