SELECT year, buurt_code, row_no, buurt_name, count(object_id) AS addresses
FROM domestic_shapes LEFT JOIN address_areas USING (year, buurt_code)
GROUP BY ALL
