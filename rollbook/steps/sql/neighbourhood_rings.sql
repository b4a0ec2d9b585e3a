SELECT year, buurt_code, count(*) AS rings,
       count(*) FILTER (was_reversed) AS reversed_rings, addresses
FROM clean_area_rings JOIN usable_shape_rows USING (row_no)
GROUP BY ALL
