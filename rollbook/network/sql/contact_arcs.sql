-- Every two people who are joined in any layer, once in each direction.
SELECT year, i, j FROM grouped_undirected_edges
UNION SELECT year, j, i FROM grouped_undirected_edges
