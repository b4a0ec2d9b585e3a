SELECT year, id, label, active FROM base_nodes ORDER BY year, id
