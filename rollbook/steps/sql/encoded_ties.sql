SELECT file_year AS year, s.id AS i, t.id AS j, layer
FROM network_ties
JOIN node_mapping s ON s.label = source_label
JOIN node_mapping t ON t.label = target_label
WHERE file_year BETWEEN 2009 AND 2023
