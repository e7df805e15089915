WITH b AS (
  SELECT percentile_disc(0.99) WITHIN GROUP (ORDER BY total_area) AS a99,
         percentile_disc(0.99) WITHIN GROUP (ORDER BY rooms) AS r99,
         percentile_disc(0.99) WITHIN GROUP (ORDER BY balcony) AS b99,
         percentile_disc(0.99) WITHIN GROUP (ORDER BY ceiling_height) AS c99,
         percentile_disc(0.01) WITHIN GROUP (ORDER BY ceiling_height) AS c01
  FROM flats),
trimmed AS (
  SELECT f.* FROM flats f, b
  WHERE f.total_area < b.a99 AND f.rooms < b.r99 AND f.balcony < b.b99
    AND f.ceiling_height < b.c99 AND f.ceiling_height > b.c01),
l AS (SELECT DISTINCT * FROM listings)
SELECT * FROM trimmed
