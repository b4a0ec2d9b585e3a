SELECT year, object_type, object_id, buurt_eff_r AS margin_m
FROM address_areas LEFT JOIN neighbourhood_metadata USING (year, buurt_code)
