SELECT percentile_disc(0.99) WITHIN GROUP (ORDER BY total_area)::DOUBLE AS total_area_limit,
       percentile_disc(0.99) WITHIN GROUP (ORDER BY rooms)::INTEGER AS rooms_limit,
       percentile_disc(0.99) WITHIN GROUP (ORDER BY balcony)::INTEGER AS balcony_limit,
       percentile_disc(0.99) WITHIN GROUP (ORDER BY ceiling_height)::DOUBLE AS ceiling_height_limit_h,
       percentile_disc(0.01) WITHIN GROUP (ORDER BY ceiling_height)::DOUBLE AS ceiling_height_limit_l
FROM flats
