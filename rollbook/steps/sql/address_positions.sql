SELECT year, object_type, object_id, centroid_x, centroid_y
FROM address_areas LEFT JOIN neighbourhood_measures USING (year, buurt_code)
