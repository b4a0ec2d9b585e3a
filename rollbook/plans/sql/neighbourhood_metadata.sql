SELECT year, buurt_code, buurt_name, centroid_x AS buurt_centroid_x, centroid_y AS buurt_centroid_y,
       lat AS buurt_centroid_lat, lon AS buurt_centroid_lon, sqrt(area_m2 / pi()) AS buurt_eff_r
FROM neighbourhood_measures
LEFT JOIN points_in_degrees ON x = centroid_x AND y = centroid_y
