SELECT year, layer_group, least(n.i, n.j) AS i, greatest(n.i, n.j) AS j,
       count(DISTINCT layer)::INT AS layers, count(DISTINCT n.i) = 2 AS mutual
FROM layered_network n
WHERE n.i <> n.j
GROUP BY 1, 2, 3, 4
