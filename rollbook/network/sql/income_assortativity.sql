WITH ranks AS (
    SELECT year, id, household_income_percentile AS p
    FROM income_nodes JOIN node_mapping USING (label) WHERE p IS NOT NULL
), ends AS (
    SELECT e.year, layer_group, unnest([a.p, b.p]) AS x, unnest([b.p, a.p]) AS y
    FROM grouped_undirected_edges e
    JOIN ranks a ON a.year = e.year AND a.id = i
    JOIN ranks b ON b.year = e.year AND b.id = j
)
SELECT year, layer_group, count(*) // 2 AS edges, avg(abs(x - y)) AS mean_gap,
       CASE WHEN min(x) < max(x) THEN corr(x, y) END AS assortativity
FROM ends
GROUP BY year, layer_group
