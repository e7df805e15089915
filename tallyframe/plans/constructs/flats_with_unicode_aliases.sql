SELECT flat_id AS "квартира", total_area AS "площадь" FROM flats
