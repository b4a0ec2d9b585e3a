SELECT year, object_type, object_id, lat, lon
FROM address_positions
LEFT JOIN points_in_degrees ON x = centroid_x AND y = centroid_y AND in_domain
