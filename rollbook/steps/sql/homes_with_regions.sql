SELECT *
FROM (SELECT year, label, gemeente_code, buurt_code FROM home_locations)
LEFT JOIN neighbourhood_metadata USING (year, buurt_code)
LEFT JOIN municipality_metadata USING (year, gemeente_code)
