SELECT row_no, file_year AS year, coalesce(statcode, bu_code) AS buurt_code, buurt_name, shape
FROM area_shapes
WHERE coalesce(statcode, bu_code) IS NOT NULL AND buurt_name IS DISTINCT FROM 'Buitenland'
