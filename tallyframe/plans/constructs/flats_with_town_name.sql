SELECT f.flat_id, tw.town FROM flats f LEFT JOIN (SELECT city_id, city AS town FROM towns) tw ON tw.city_id = f.city_id
