WITH placed AS (
    SELECT year, id, buurt_centroid_x AS x, buurt_centroid_y AS y, buurt_eff_r AS radius
    FROM node_panel WHERE active AND buurt_centroid_x IS NOT NULL
), lengths AS (
    SELECT e.year, layer_group, sqrt((a.x - b.x)^2 + (a.y - b.y)^2) AS metres,
           a.radius + b.radius AS margin
    FROM grouped_undirected_edges e
    JOIN placed a ON a.year = e.year AND a.id = i
    JOIN placed b ON b.year = e.year AND b.id = j
)
SELECT year, layer_group,
       list_max([km FOR km IN [0, 1, 5, 10, 25, 50, 100] IF km <= metres / 1000]) AS band_km,
       count(*) AS edges, avg(metres) AS mean_distance_m,
       count(*) FILTER (metres <= margin) AS within_margin
FROM lengths
GROUP BY 1, 2, 3
