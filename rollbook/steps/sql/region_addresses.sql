SELECT year, landsdeel, provincie, coropgebied, count(object_id) AS addresses
FROM municipality_metadata LEFT JOIN address_areas USING (year, gemeente_code)
WHERE year BETWEEN 2009 AND 2023
GROUP BY ALL
