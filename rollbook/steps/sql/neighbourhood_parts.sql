SELECT year, buurt_code, count(DISTINCT polygon) AS polygons, addresses
FROM (SELECT row_no, unnest(shape)
           AS polygon FROM area_shapes) JOIN usable_shape_rows USING (row_no)
GROUP BY ALL
