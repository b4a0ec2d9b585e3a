SELECT year, buurt_code, area_m2, count(object_id) AS addresses,
       1e6 * count(object_id) / area_m2 AS addresses_per_km2
FROM neighbourhood_measures LEFT JOIN address_areas USING (year, buurt_code)
GROUP BY year, buurt_code, area_m2
