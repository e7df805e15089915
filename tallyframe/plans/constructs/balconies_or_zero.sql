SELECT flat_id, COALESCE(balcony, 0) AS balcony FROM flats
