WITH delivered_rows AS (
    SELECT file_year AS year, 'persons' AS source_name FROM persons
    UNION ALL SELECT file_year, 'education_records' FROM education_records
    UNION ALL SELECT file_year, 'area_shapes' FROM area_shapes
    UNION ALL SELECT file_year, 'municipality_sheets' FROM municipality_sheets
    UNION ALL SELECT file_year, 'network_ties' FROM network_ties
    UNION ALL SELECT file_year, 'household_incomes' FROM household_incomes
    UNION ALL SELECT file_year, 'personal_incomes' FROM personal_incomes
    UNION ALL SELECT try_cast(column_name[3:] AS INT), 'object_areas'
              FROM object_areas, (DESCRIBE SELECT * FROM object_areas)
), needs(source_name, since) AS (
    VALUES ('persons', 0), ('education_records', 0), ('object_areas', 0), ('area_shapes', 0),
           ('municipality_sheets', 0), ('network_ties', 2011), ('household_incomes', 2011),
           ('personal_incomes', 2011)
)
SELECT y.year::INT AS year, n.source_name, count(d.year) AS row_count,
       count(d.year) > 0 AS delivered,
       bool_and(count(d.year) > 0) OVER (PARTITION BY y.year) AS year_ready
FROM range(2009, 2025) AS y(year)
JOIN needs n ON y.year >= since
LEFT JOIN delivered_rows d ON d.year = y.year AND d.source_name = n.source_name
GROUP BY y.year, n.source_name
