WITH counts AS (
    SELECT year, buurt_code, count(*) AS people
    FROM base_nodes JOIN home_locations USING (year, label) WHERE active GROUP BY ALL
), parts AS (
    SELECT year, unnest(['WK' || buurt_code[3:8], 'GM' || buurt_code[3:6]]) AS area_code,
           area_m2 AS area, centroid_x AS x, centroid_y AS y, people
    FROM neighbourhood_measures LEFT JOIN counts USING (year, buurt_code)
    WHERE centroid_x IS NOT NULL
)
SELECT year, area_code, count(*) AS neighbourhoods, sum(area) AS area_m2,
       sqrt(area_m2 / pi()) AS eff_r,
       sum(area * x) / area_m2 AS centroid_x, sum(area * y) / area_m2 AS centroid_y,
       coalesce(sum(people), 0)::BIGINT AS residents,
       sum(people * x) / sum(people) AS population_x, sum(people * y) / sum(people) AS population_y
FROM parts
GROUP BY year, area_code
